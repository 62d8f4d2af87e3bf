"""Versioned storage for fitted models and their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowline.operators.literals import literal_table
from flowline.operators.regression import LinearModel
from flowline.sources.files import write_parquet
from flowline.sources.tables import VersionedTable

MODEL_SCHEMA = "term_no int, term string, coefficient double, examples bigint"


class ModelStore:
    """A versioned store for a single model, located under `folder`.

    Saves are atomic, so a concurrent reader loads either the old or the new version. Metrics are
    retained for every version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.terms = VersionedTable(spark, f"{folder}/model", MODEL_SCHEMA)
        self._metrics_folder = f"{folder}/metrics"

    def save(self, model: LinearModel) -> None:
        """Save `model` as the current version."""
        rows = [
            (term_no, *term, model.examples)
            for term_no, term in enumerate(model.terms())
        ]
        self.terms.replace(literal_table(self.spark, MODEL_SCHEMA, rows))

    def load(self) -> LinearModel | None:
        """Load the current version, or return None if no model has been saved."""
        rows = sorted(self.terms.read().collect())
        if not rows:
            return None
        intercept, *terms = rows
        weights = {term.term: term.coefficient for term in terms}
        return LinearModel(intercept.coefficient, weights, intercept.examples)

    def record(self, metrics_df: DataFrame) -> DataFrame:
        """Write `metrics_df` for the current version and return the stored metrics."""
        folder = f"{self._metrics_folder}/model_version={self.terms.version()}"
        return write_parquet(metrics_df, folder)

    def metrics(self) -> DataFrame:
        """Return the recorded metrics for all versions, oldest first."""
        return self.spark.read.parquet(self._metrics_folder).orderBy("model_version")
