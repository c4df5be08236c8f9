"""Exact and approximate medians, quantiles and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
)

from swipewatch.functions.arithmetic import all_not_null
from swipewatch.functions.rules import FIVE_FLAG_RULES, RiskRules
from swipewatch.operators.ordering import with_running_sums

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's lower median without a single-task sort, omitting all-null columns."""
    if not columns:
        return {}
    numeric_df = df.select([col(name).cast("double") for name in columns])
    unpivoted_df = numeric_df.unpivot([], list(columns), "name", "value").filter(
        col("value").isNotNull()
    )
    cumulative_counts = with_running_sums(
        unpivoted_df.groupBy("name", "value").count(), ["name"], ["value"], ["count"]
    )
    preceding_count = col("count_before")
    total_count = col("count_total")
    is_median = (2 * preceding_count < total_count) & (
        2 * (preceding_count + col("count")) >= total_count
    )
    return dict(cumulative_counts.filter(is_median).select("name", "value").collect())


def with_imputed(
    df: DataFrame, columns: Sequence[str], medians: dict[str, float]
) -> DataFrame:
    """Add ``<column>_imputed``, filling nulls with the column's median, or 0 if none is given."""
    return df.withColumns(
        {
            f"{name}_imputed": coalesce(
                name, lit(medians.get(name, 0)).cast(df.schema[name].dataType)
            )
            for name in columns
        }
    )


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null and null counts and approximate median (0 if none)."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            count_if(isnull(name)).alias("null_count"),
            coalesce(percentile_approx(name, 0.5, SKETCH_ACCURACY), lit(0.0)).alias(
                "median_value"
            ),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("_figures")).select(inline("_figures"))


def estimate_usd_quantiles(
    usd_payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Estimate quantiles of ``amount_usd`` and count high-value payments per currency."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        usd_payments.filter(all_not_null(["currency", "amount"]))
        .groupBy("currency")
        .agg(
            count("*").alias("value_count"),
            F.sum(rules.is_high_value(col("amount_usd"))).alias("high_value_rows"),
            lit(list(percentiles)).alias("percent_point"),
            percentile_approx("amount_usd", probabilities, SKETCH_ACCURACY).alias(
                "quantile_usd"
            ),
        )
        .withColumn("_point", explode(arrays_zip("percent_point", "quantile_usd")))
        .select(
            "currency",
            "_point.percent_point",
            "value_count",
            "high_value_rows",
            "_point.quantile_usd",
        )
    )
