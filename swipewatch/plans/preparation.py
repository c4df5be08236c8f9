"""Jobs that profile stored data and build model-ready datasets."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, struct

from swipewatch.operators import features, quality, quantiles
from swipewatch.operators.scaling import FeatureScaler, deviations, scaled_name
from swipewatch.sources import datasets, storage
from swipewatch.sources.tables import create_small_df

log = logging.getLogger(__name__)

IMPUTED_FEATURES = ("amount", "user_tx_count")

# Stored in the model-ready directory; the leading underscore makes Parquet readers skip it.
SCALING_FILE = "_scaling.json"


def inspect_dataset(rows: DataFrame, name: str) -> DataFrame:
    """Log the schema, a preview and the columns with nulls; return null counts per column."""
    quality.log_schema(rows, f"Schema of {name}")
    quality.log_preview(rows, f"First rows of {name}")
    null_counts = quality.count_nulls(rows).withColumn(
        "has_nulls", col("null_count") > 0
    )
    column_stats = null_counts.collect()
    columns_with_nulls = [row.column_name for row in column_stats if row.has_nulls]
    log.info(
        "%s has %d rows; columns with nulls: %s",
        name,
        column_stats[0].row_count,
        columns_with_nulls,
    )
    return create_small_df(rows.sparkSession, column_stats, null_counts.schema)


def prepare_risk_features(spark: SparkSession, landed: str, output: str) -> DataFrame:
    """Overwrite the tree model's training dataset with nine zero-filled features and the label."""
    features_df = features.risk_features(spark.read.parquet(landed))
    prepared = features_df.select(*features.RISK_FEATURES, features.RISK_LABEL)
    return datasets.replace_dataset(prepared, output)


def prepare_burst_features(payments: DataFrame, output: str) -> DataFrame:
    """Overwrite the logistic model's dataset with six raw and scaled features per complete payment.

    The features are stored as columns and as the vectors ``features_vector`` and
    ``scaled_features``. The scaler is saved alongside them, and training stores it with the model.
    """
    quality.log_schema(payments, f"{payments.count()} payments before cleaning")
    quality.log_preview(payments, "First payments before cleaning")
    # Checkpoint so that the statistics and the write don't repeat the window-count shuffle.
    features_df = storage.checkpoint_reliably(features.burst_features(payments))
    null_counts_expr = struct(
        *(count_if(isnull(name)).alias(name) for name in features_df.columns)
    )
    stats = features_df.agg(
        count("*"), null_counts_expr, deviations(features.BURST_FEATURES)
    )
    row_count, null_counts, stddevs = stats.first()
    quality.log_schema(features_df, f"{row_count} payments after cleaning")
    quality.log_preview(features_df, "First payments after cleaning")
    log.info("Nulls before scaling: %s", null_counts.asDict())

    medians = quantiles.compute_exact_medians(
        features_df, [name for name in IMPUTED_FEATURES if null_counts[name]]
    )
    imputed = quantiles.with_imputed(features_df, IMPUTED_FEATURES, medians)
    scaler = FeatureScaler(stddevs.asDict())
    stored = datasets.replace_dataset(_with_vectors(scaler.apply(imputed)), output)
    quality.log_preview(stored, "First model-ready rows")
    scaler.save(payments.sparkSession, f"{output}/{SCALING_FILE}")
    return stored


def _with_vectors(scaled: DataFrame) -> DataFrame:
    raw_columns = list(features.BURST_FEATURES)
    assemblers = [
        VectorAssembler(inputCols=raw_columns, outputCol="features_vector"),
        VectorAssembler(
            inputCols=list(map(scaled_name, raw_columns)), outputCol="scaled_features"
        ),
    ]
    return PipelineModel(assemblers).transform(scaled)
