"""Preprocessing as a ``pyspark.ml`` pipeline stage."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from panelwright.config import DatasetConfig
from panelwright.operators.preprocessing import FittedState
from panelwright.plans.preprocess import fit_state
from panelwright.sources.datasets import load_state
from panelwright.sources.ledger import Ledger


class PanelPreprocessorModel(Model):
    """Adds the series ``id`` to each row, and scales and encodes features with the fitted state."""

    def __init__(self, state: FittedState) -> None:
        super().__init__()
        self.state = state

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "PanelPreprocessorModel":
        """Load the model most recently committed to ``folder``."""
        return cls(load_state(spark, Ledger(spark, folder).latest().path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.transform(dataset)


class PanelPreprocessor(Estimator):
    """Fits ID and category encodings and scalers on a panel, and commits them to ``folder``."""

    def __init__(self, config: DatasetConfig, folder: str) -> None:
        super().__init__()
        self.config = config
        self.folder = folder

    def _fit(self, dataset: DataFrame) -> PanelPreprocessorModel:
        with Ledger(dataset.sparkSession, self.folder).commit("state") as path:
            state = fit_state(dataset, self.config, path)
        return PanelPreprocessorModel(state)
