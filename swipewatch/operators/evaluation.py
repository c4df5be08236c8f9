"""Model evaluation: confusion matrices, threshold curves, ROC AUC and threshold selection.

Input DataFrames need ``label`` (0, 1 or null) and ``score``. Unlabelled rows are ignored, and
results are grouped by the ``by`` columns, which usually identify the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.arithmetic import alias_columns, ratio_or_zero
from swipewatch.operators.features import filter_labelled
from swipewatch.operators.ordering import with_running_sums
from swipewatch.operators.skew import look_up_with_broadcast

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

NEUTRAL_THRESHOLD = 0.5
SERVING_THRESHOLD = 0.98

# Added to the F1 denominator in the threshold curve, where precision and recall may both be 0.
F1_SMOOTHING = 0.000001

# Approximate metrics summarize each class's scores with this many evenly spaced quantiles.
SKETCH_POINTS = 1_024
SKETCH_ACCURACY = 5_000
MAX_BROADCAST_SKETCHES = 2_000

GroupColumns = Sequence[str]


def confusion_counts(
    label: Column, predicted: Column, copies: Column | None = None
) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, optionally weighted by ``copies``."""
    conditions = {
        "tp": (label == 1) & predicted,
        "fp": (label == 0) & predicted,
        "fn": (label == 1) & ~predicted,
        "tn": (label == 0) & ~predicted,
    }
    weight = lit(1) if copies is None else copies
    return [
        coalesce(F.sum(when(condition, weight)), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def confusion_metrics() -> dict[str, Column]:
    """Return precision, recall, F1 and accuracy from the confusion counts, or 0 if undefined."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
    }


def named_confusion_matrix() -> Column:
    """Return the confusion matrix as a nested struct keyed by actual and predicted class."""

    def build_matrix_row(name: str, non_fraud_col: str, fraud_col: str) -> Column:
        return struct(
            col(non_fraud_col).alias("predicted_non_fraud"),
            col(fraud_col).alias("predicted_fraud"),
        ).alias(name)

    rows = build_matrix_row("actual_non_fraud", "tn", "fp"), build_matrix_row(
        "actual_fraud", "fn", "tp"
    )
    return struct(*rows).alias("confusion_matrix")


def confusion_at_thresholds(
    scores: DataFrame, by: GroupColumns, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute confusion counts per named threshold. Scores at or above it predict fraud."""
    matrices = [
        struct(
            lit(name).alias("threshold_name"),
            *confusion_counts(col("label"), col("score") >= threshold),
        )
        for name, threshold in thresholds.items()
    ]
    grouped = (
        filter_labelled(scores, "label")
        .groupBy(*by)
        .agg(array(*matrices).alias("_matrices"))
    )
    return grouped.select(*by, inline("_matrices"))


def class_metrics(
    scores: DataFrame, by: GroupColumns, threshold: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Compute one-vs-rest metrics per class. Scores strictly above the threshold predict 1."""
    counts = confusion_counts(col("label"), col("score") > threshold)
    negative_class_counts = [
        col(source_col).alias(name)
        for name, source_col in zip(CONFUSION_COLUMNS, reversed(CONFUSION_COLUMNS))
    ]
    class_matrices = array(
        struct(lit(0).alias("label"), *negative_class_counts),
        struct(lit(1).alias("label"), *CONFUSION_COLUMNS),
    )
    support = col("tp") + col("fn")
    group_window = Window.partitionBy(*by)
    metrics = confusion_metrics()
    weighted_f1_sum = F.sum(support * metrics["f1_score"]).over(group_window)
    return (
        filter_labelled(scores, "label")
        .groupBy(*by)
        .agg(*counts)
        .select(*by, inline(class_matrices))
        .select(
            *by,
            "label",
            support.alias("support"),
            *alias_columns(metrics),
            ratio_or_zero(weighted_f1_sum, F.sum(support).over(group_window)).alias(
                "weighted_f1"
            ),
        )
    )


def threshold_curve(scores: DataFrame, by: GroupColumns) -> DataFrame:
    """Compute precision, recall and F1 using each distinct score as the ``threshold``.

    ``hits`` and ``misses`` count the positives and negatives with exactly that score, ``tp`` and
    ``fp`` count those at or above it, and ``positives`` and ``negatives`` are the group totals.
    """
    score_counts = (
        filter_labelled(scores, "label")
        .groupBy(*by, col("score").alias("threshold"))
        .agg(F.sum("label").alias("hits"), F.sum(1 - col("label")).alias("misses"))
    )
    tp = col("hits_before") + col("hits")
    fp = col("misses_before") + col("misses")
    precision = tp / (tp + fp)
    recall = try_divide(tp, "hits_total")
    return with_running_sums(
        score_counts, by, [desc("threshold")], ["hits", "misses"]
    ).select(
        *score_counts.columns,
        col("hits_total").alias("positives"),
        col("misses_total").alias("negatives"),
        tp.alias("tp"),
        fp.alias("fp"),
        precision.alias("precision_score"),
        recall.alias("recall_score"),
        (2 * precision * recall / (precision + recall + F1_SMOOTHING)).alias(
            "f1_score"
        ),
    )


def curve_summary(scores: DataFrame, by: GroupColumns) -> DataFrame:
    """Compute each group's exact ROC AUC and best-F1 threshold, with its counts and metrics.

    Tied scores count half towards the AUC, which is null if a class is absent. F1 ties resolve to
    the lowest threshold. Without positives, the threshold is null and no fraud is predicted.
    """
    concordant_pairs = F.sum(col("misses") * (col("tp") - col("hits") / 2))
    candidate = struct(
        "f1_score", (-col("threshold")).alias("lowness"), "threshold", "tp", "fp"
    )
    positives = col("positives")
    negatives = col("negatives")
    tp = coalesce("_best.tp", lit(0))
    fp = coalesce("_best.fp", lit(0))
    return (
        threshold_curve(scores, by)
        .groupBy(*by)
        .agg(
            coalesce(F.max(positives), lit(0)).alias("positives"),
            coalesce(F.max(negatives), lit(0)).alias("negatives"),
            concordant_pairs.alias("_pairs_won"),
            # Skip thresholds that only add negatives, since they cannot improve F1.
            F.max(when(col("hits") > 0, candidate)).alias("_best"),
        )
        .select(
            *by,
            positives,
            negatives,
            try_divide("_pairs_won", positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            col("_best.threshold").alias("best_threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (positives - tp).alias("fn"),
            (negatives - fp).alias("tn"),
        )
        .withColumns(confusion_metrics())
    )


def approx_roc_auc(scores: DataFrame, by: GroupColumns) -> DataFrame:
    """Estimate ROC AUC within 0.0014 in one pass, with a fixed shuffle size per task and group.

    Each class's quantile sketch approximates its distribution within 1/2048 + 1/5000, however
    skewed the scores are. The AUC error is bounded by the sum of the two sketch errors.
    """
    sketch_points = _class_sketches(scores, by).select(
        "*", explode("_points").alias("score")
    )
    score_counts = sketch_points.groupBy(*by, "score").agg(
        F.sum("label").alias("hits"),
        F.sum(1 - col("label")).alias("misses"),
        F.max(col("_size") * col("label")).alias("positives"),
        F.max(col("_size") * (1 - col("label"))).alias("negatives"),
    )
    cumulative_positives = F.sum("hits").over(
        Window.partitionBy(*by).orderBy(desc("score"))
    )
    return (
        score_counts.withColumn(
            "_pairs_won", col("misses") * (cumulative_positives - col("hits") / 2)
        )
        .groupBy(*by)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            try_divide(F.sum("_pairs_won"), F.sum("hits") * F.sum("misses")).alias(
                "roc_auc"
            ),
        )
    )


def approx_best_threshold(scores: DataFrame, by: GroupColumns) -> DataFrame:
    """Find a threshold with F1 within 0.003 of the optimum, and return it with its exact F1.

    Takes two passes and does not sort the input. Candidates are quantiles of the positive class's
    scores. The first candidate above the optimal threshold loses at most 1/1024 + 2/5000 of the
    positives and adds no false positives.
    """
    sketches = (
        filter_labelled(scores, "label")
        .groupBy(*by)
        .agg(
            F.sum("label").alias("positives"),
            _quantiles(when(col("label") == 1, col("score")), offset=1).alias(
                "_points"
            ),
        )
    )
    labelled_df = filter_labelled(scores, "label").select(*by, "label", "score")
    bucket_counts = (
        _with_floor_threshold(
            look_up_with_broadcast(labelled_df, sketches, by, MAX_BROADCAST_SKETCHES)
        )
        .groupBy(*by, "positives", "threshold")
        .agg(F.sum("label").alias("hits"), count("*").alias("flagged"))
    )
    threshold_window = Window.partitionBy(*by).orderBy(desc_nulls_last("threshold"))
    tp = F.sum("hits").over(threshold_window)
    predicted_positives = F.sum("flagged").over(threshold_window)
    candidate = struct(
        (2 * tp / (predicted_positives + col("positives"))).alias("f1_score"),
        "threshold",
    )
    return (
        bucket_counts.withColumn(
            "_point", when(col("threshold").isNotNull(), candidate)
        )
        .groupBy(*by, "positives")
        .agg(F.max("_point").alias("_best"))
        .select(*by, "positives", "_best.threshold", "_best.f1_score")
    )


def _class_sketches(scores: DataFrame, by: GroupColumns) -> DataFrame:
    """Compute the row count and midpoint quantiles of the scores per group and label."""
    grouped = filter_labelled(scores, "label").groupBy(*by, "label")
    return grouped.agg(
        count("*").alias("_size"), _quantiles(col("score"), offset=0.5).alias("_points")
    )


def _quantiles(score: Column, offset: float) -> Column:
    """Return ascending quantiles, one per equal-frequency bin, at fraction ``offset`` of each."""
    percentiles_sql = ", ".join(
        f"{(index + offset) / SKETCH_POINTS}D" for index in range(SKETCH_POINTS)
    )
    return percentile_approx(score, expr(f"array({percentiles_sql})"), SKETCH_ACCURACY)


def _with_floor_threshold(rows: DataFrame) -> DataFrame:
    """Add ``threshold``, the largest value in ``_points`` <= ``score``, using binary search."""
    floor_index = col("_reached")
    rows = rows.withColumn("_reached", lit(-1))
    for power in reversed(range(SKETCH_POINTS.bit_length())):
        probe_index = floor_index + 2**power
        meets_threshold = get("_points", probe_index) <= col("score")
        rows = rows.withColumn(
            "_reached", when(meets_threshold, probe_index).otherwise(floor_index)
        )
    return rows.withColumn("threshold", get("_points", floor_index))
