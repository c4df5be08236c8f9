"""Standard scaling without centring, which can be saved and applied to new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_samp, struct, when

from swipewatch.sources import storage


def scaled_name(feature: str) -> str:
    """Return the output column name that :meth:`FeatureScaler.apply` uses for a feature."""
    return f"scaled_{feature}"


def deviations(features: Sequence[str]) -> Column:
    """Return an aggregate struct of per-feature standard deviations for :class:`FeatureScaler`."""
    # Rounding error can give a constant column a tiny non-zero stddev; avoid dividing by it.
    stddevs = [when(F.min(name) < F.max(name), stddev_samp(name)) for name in features]
    return struct(
        *(stddev.otherwise(0.0).alias(name) for name, stddev in zip(features, stddevs))
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Scales each feature by its sample standard deviation.

    The standard deviation is 0 for a feature that is constant or has fewer than two values.
    Equivalent to Spark ML's ``StandardScaler``, but uses plain columns, which allows Parquet
    column pruning and code generation without building a vector per row.
    """

    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute each feature's standard deviation in a single pass."""
        return cls(df.agg(deviations(features)).first()[0].asDict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        """Load the scaler saved at ``path``."""
        return cls(storage.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler as a single JSON file."""
        storage.write_json(spark, path, self.deviations)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_<feature>`` for every feature; zero-variance features scale to 0."""
        return df.withColumns(
            {
                scaled_name(name): col(name) / stddev if stddev else lit(0.0)
                for name, stddev in self.deviations.items()
            }
        )
