"""Test that approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from swipewatch.operators import evaluation
from swipewatch.operators.currency import DEFAULT_RATES
from swipewatch.queries.evaluation import best_threshold_approx, roc_auc_approx
from swipewatch.queries.preparation import approx_feature_medians
from swipewatch.queries.rules import approx_amount_quantiles
from swipewatch.sources.tables import create_small_df
from tests.support import f1_by_threshold, roc_auc, read_table_rows


def get_labelled_scores(data_dir):
    scores_by_model = defaultdict(list)
    for row in read_table_rows(data_dir, "holdout_scores"):
        if row["label"] is not None:
            scores_by_model[row["model_id"]].append((row["label"], row["score"]))
    return scores_by_model


def generate_skewed_scores():
    """Generate holdout sets far larger than a sketch, with scores near 0, near 1 or heavily tied."""
    rng = random.Random(5)
    transforms = {
        1: lambda x: x * 1e-9,
        2: lambda x: 1 - (1 - x) * 1e-9,
        3: lambda x: round(x, 1),
    }
    labels = [int(rng.random() < 0.2) for _ in range(40_000)]
    return {
        model_id: [
            (label, transform(rng.betavariate(2 + 2 * label, 3))) for label in labels
        ]
        for model_id, transform in transforms.items()
    }


def assert_aucs_are_close(result_df, scores_by_model):
    rows = {row.model_id: row for row in result_df.collect()}
    assert rows.keys() == scores_by_model.keys()
    for model_id, pairs in scores_by_model.items():
        positives = sum(label for label, _ in pairs)
        assert (rows[model_id].positives, rows[model_id].negatives) == (
            positives,
            len(pairs) - positives,
        )
        expected_auc = (
            pytest.approx(roc_auc(pairs), abs=0.0014)
            if 0 < positives < len(pairs)
            else None
        )
        assert rows[model_id].roc_auc == expected_auc


def assert_thresholds_are_near_optimal(result_df, scores_by_model):
    rows = {row.model_id: row for row in result_df.collect()}
    assert rows.keys() == scores_by_model.keys()
    for model_id, pairs in scores_by_model.items():
        row, f1 = rows[model_id], f1_by_threshold(pairs)
        assert row.positives == sum(label for label, _ in pairs)
        if row.positives:
            assert row.f1_score == pytest.approx(f1[row.threshold])
            assert row.f1_score >= max(f1.values()) - 0.003
        else:
            assert (row.threshold, row.f1_score) == (None, None)


def test_approx_roc_auc_is_within_tolerance(spark, any_dir):
    assert_aucs_are_close(roc_auc_approx(spark, any_dir), get_labelled_scores(any_dir))


def test_approx_thresholds_are_near_optimal(spark, any_dir):
    result_df = best_threshold_approx(spark, any_dir)
    assert_thresholds_are_near_optimal(result_df, get_labelled_scores(any_dir))


def test_error_bounds_hold_for_skewed_scores(spark):
    scores_by_model = generate_skewed_scores()
    rows = [
        (model_id, *pair)
        for model_id, pairs in scores_by_model.items()
        for pair in pairs
    ]
    scores_df = create_small_df(spark, rows, "model_id long, label int, score double")
    assert_aucs_are_close(
        evaluation.approx_roc_auc(scores_df, ["model_id"]), scores_by_model
    )
    thresholds_df = evaluation.approx_best_threshold(scores_df, ["model_id"])
    assert_thresholds_are_near_optimal(thresholds_df, scores_by_model)


def test_approx_thresholds_when_model_count_exceeds_broadcast_limit(
    strained, awkward_dir, monkeypatch
):
    monkeypatch.setattr(evaluation, "MAX_BROADCAST_SKETCHES", 1)
    result_df = best_threshold_approx(strained, awkward_dir)
    assert_thresholds_are_near_optimal(result_df, get_labelled_scores(awkward_dir))


def test_approx_medians_are_within_rank_tolerance(spark, any_dir):
    landed_rows = read_table_rows(any_dir, "landed_features")
    medians_df = approx_feature_medians(spark, any_dir)
    assert medians_df.count() == 3
    for name, value_count, null_count, median in medians_df.collect():
        values = sorted(row[name] for row in landed_rows if row[name] is not None)
        assert (value_count, null_count) == (
            len(values),
            len(landed_rows) - len(values),
        )
        assert median in (values or [0.0])
        count_below = bisect_left(values, median)
        count_above = len(values) - bisect_right(values, median)
        assert max(count_below, count_above) <= 0.501 * len(values) + 1


def test_approx_usd_quantiles_are_within_rank_tolerance(spark, any_dir):
    usd_by_currency = defaultdict(list)
    for row in read_table_rows(any_dir, "card_transactions"):
        if row["amount"] is not None and row["currency"] is not None:
            usd_by_currency[row["currency"]].append(
                row["amount"] * DEFAULT_RATES.get(row["currency"], 1)
            )
    rows = approx_amount_quantiles(spark, any_dir).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 4 * len(usd_by_currency)
    for currency, percent, value_count, high_value_count, quantile in rows:
        values = sorted(usd_by_currency[currency])
        assert (value_count, high_value_count) == (
            len(values),
            sum(value > 7000 for value in values),
        )
        assert quantile in values
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        rank_tolerance = 0.001 * len(values) + 1
        assert (
            min_rank - rank_tolerance
            <= len(values) * percent / 100
            <= max_rank + rank_tolerance
        )
