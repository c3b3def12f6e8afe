"""DataFrame transformations, parameterized by key, time and value columns."""
