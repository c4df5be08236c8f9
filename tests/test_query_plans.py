"""Tests for query plan scalability: pruned scans, few shuffles and no redundant computation."""

import pytest

from swipewatch.plans.training import train_logistic
from swipewatch.queries import (
    audits,
    ingestion,
    monitoring,
    preparation,
    rules,
    scoring,
    velocity,
)
from swipewatch.queries.common import read_fx_rates
from tests.support import get_executed_plan, read_table_rows, work_done

EXPECTED_SHUFFLE_COUNTS = [
    (ingestion.parse_messages, 0),
    (rules.usd_static_flags, 0),
    (preparation.calendar_features, 0),
    (scoring.score_with_supplied_model, 0),
    (rules.user_amount_profiles, 1),
    (rules.usd_amount_anomalies, 1),
    (velocity.tumbling_window_counts, 1),
    (velocity.velocity_closed_windows, 1),
    (velocity.peak_sliding_velocity, 1),
    (velocity.rolling_five_minute_counts, 1),
    (velocity.user_window_fanout, 1),
    (velocity.sliding_window_verdicts, 1),
    (velocity.sliding_window_counts, 2),
    (rules.batch_scope_effect, 2),
    (monitoring.prediction_flips, 2),
]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    EXPECTED_SHUFFLE_COUNTS,
    ids=lambda x: getattr(x, "__name__", x),
)
def test_number_of_shuffles(spark, data_dir, query, shuffles):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("+- Exchange") == shuffles
    assert plan.count("FileScan") == 1
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.backfill_risk_features,
        rules.compare_rule_versions,
        rules.batch_scope_effect,
        velocity.peak_sliding_velocity,
    ],
)
def test_hot_user_key_requires_only_three_scans(strained, awkward_dir, query):
    with work_done(strained) as fx_read_metrics:
        if query in (ingestion.backfill_risk_features, rules.compare_rule_versions):
            read_fx_rates(strained, awkward_dir)
    with work_done(strained) as query_metrics:
        result_df = query(strained, awkward_dir)
        # The backfill runs eagerly and returns its written output, so it needs no action.
        if query is not ingestion.backfill_risk_features:
            result_df.collect()
    assert query_metrics["file_scans"] - fx_read_metrics["file_scans"] == 3


def test_logistic_preparation_and_training_shuffle_each_row_once(
    spark, data_dir, folder
):
    with work_done(spark) as preparation_metrics:
        prepared_df = preparation.prepare_scaled_features(spark, data_dir)
    with work_done(spark) as training_metrics:
        train_logistic(spark, prepared_df.inputFiles()[0].rpartition("/")[0], folder)
    num_payments = len(read_table_rows(data_dir, "card_transactions"))
    assert 0.9 * num_payments < preparation_metrics["rows_shuffled"] < num_payments
    # Only the 20% test set is shuffled again, for ranking.
    assert training_metrics["rows_shuffled"] < 0.7 * num_payments


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(rules.user_amount_profiles(spark, data_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string,amount:double>" in plan


def test_filter_on_parsed_fields_does_not_reparse_json(spark, data_dir):
    payments_df = ingestion.parse_messages(spark, data_dir).filter(
        "amount > 1 AND user_id <> ''"
    )
    assert get_executed_plan(payments_df).count("from_json") == 1


def test_review_queue_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert "20, Partial" in get_executed_plan(
        audits.daily_review_queue(spark, data_dir)
    )
