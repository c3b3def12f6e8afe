"""Quantile forecasters and the Spark jobs that train them."""
