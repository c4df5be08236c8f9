"""Tests for streaming jobs across micro-batches, failures, interrupts and restarts."""

import logging
import os
import random
import signal
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from swipewatch.models.classifiers import Split, TreeEnsemble
from swipewatch.operators.currency import DollarRates
from swipewatch.operators.features import RISK_FEATURES
from swipewatch.plans.loading import compact_loads
from swipewatch.queries.common import DECODED_LEGACY_PAYMENTS_SQL
from swipewatch.queries.monitoring import CUMULATIVE_ALERTS_SQL
from swipewatch.queries.velocity import stream_late_tolerant_counts
from swipewatch.sources import datasets
from swipewatch.sources.tables import MESSAGE_SCHEMA, read_table
from swipewatch.sources.versions import DeltaTable, SnapshotTable
from swipewatch.streaming import alerts, feeds, landing, profiles, sliding_risk, windows
from swipewatch.streaming.feeds import DailyFeed, Feed, read_dataset_stream
from tests.support import (
    assert_matches_sql,
    time_at,
    make_current_message,
    fail_first_calls,
    get_file_mtimes,
    legacy_message,
    make_messages_df,
    run_duckdb_sql,
    collect_sorted,
)

SECONDS_PER_DAY = 86_400


class StreamingJobHarness:
    """Manages the input, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, root):
        (root / "inbox").mkdir()
        self.spark = spark
        self.root = root
        self.inbox = f"{root}/inbox"
        self.folders = f"{root}/output", f"{root}/checkpoint"
        self.delivered = 0

    def deliver(self, *payloads, arrival=0):
        self.add(make_messages_df(self.spark, payloads, self.delivered, arrival))
        self.delivered += len(payloads)

    def add(self, df):
        df.coalesce(1).write.mode("append").parquet(self.inbox)

    def feed(self, schema=MESSAGE_SCHEMA, **trigger_options):
        return Feed(
            read_dataset_stream(self.spark, self.inbox, schema), **trigger_options
        )


@pytest.fixture
def site(spark, tmp_path):
    yield StreamingJobHarness(spark, tmp_path)
    assert not spark.streams.active


def test_batch_retry_after_write_is_idempotent(site, monkeypatch, caplog):
    def run_job():
        feed = DailyFeed(site.feed(), f"{site.root}/replay")
        return landing.land_with_risk(
            feed, DollarRates.default(site.spark), *site.folders
        )

    site.deliver(make_current_message(0), make_current_message(1))
    site.deliver(
        make_current_message(2, user="late"),
        make_current_message(2),
        arrival=3 * SECONDS_PER_DAY,
    )
    fail_first_calls(monkeypatch, datasets, "load_folders", times=1)
    with pytest.raises(StreamingQueryException, match="provoked"):
        run_job()
    with caplog.at_level(logging.INFO, "swipewatch"):
        assert collect_sorted(run_job(), "message_id", "tx_count_5s") == [
            (0, 2),
            (1, 2),
            (2, 1),
            (3, 1),
        ]
    assert "is_fraudulent" in caplog.text and "| late |" in caplog.text

    mtimes_before = get_file_mtimes(site.folders[0])
    assert run_job().count() == 4 and get_file_mtimes(site.folders[0]) == mtimes_before


def test_stream_resumes_on_compacted_copy_after_crash(site, monkeypatch):
    def run_job(output_path):
        feed = Feed(read_dataset_stream(site.spark, site.inbox, maxFilesPerTrigger="1"))
        return landing.land_with_risk(
            feed, DollarRates.default(site.spark), output_path, checkpoint_path
        )

    (landed_path, checkpoint_path), compacted_path = (
        site.folders,
        f"{site.root}/compacted",
    )
    for second in range(2):
        site.deliver(make_current_message(second), b"")
    run_job(landed_path)
    site.deliver(make_current_message(2))
    fail_first_calls(monkeypatch, datasets, "load_folders", times=1)
    with pytest.raises(StreamingQueryException, match="provoked"):
        run_job(landed_path)

    mtimes_before = get_file_mtimes(landed_path)
    compacted_df = compact_loads(site.spark, landed_path, compacted_path)
    assert collect_sorted(compacted_df) == collect_sorted(
        site.spark.read.parquet(landed_path), *compacted_df.columns
    )
    assert (
        len(compacted_df.inputFiles()) == 3
    ), "one for the date, one for no date, and the latest load"
    assert collect_sorted(run_job(compacted_path), "message_id") == [
        (message_id,) for message_id in range(5)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        compact_loads(site.spark, compacted_path, landed_path)
    assert get_file_mtimes(landed_path) == mtimes_before


def test_daily_replay_uses_one_landing_query_and_removes_staged_files(
    site, monkeypatch
):
    for day in range(3):
        site.deliver(
            make_current_message(0),
            make_current_message(1),
            arrival=day * SECONDS_PER_DAY,
        )
    staged_columns = set()
    original_move = feeds.storage.move

    def record_columns_and_move(spark, source, target):
        staged_columns.update(spark.read.parquet(source).columns)
        original_move(spark, source, target)

    monkeypatch.setattr(feeds.storage, "move", record_columns_and_move)
    query_starts = fail_first_calls(monkeypatch, feeds, "running", times=0)
    feed = DailyFeed(site.feed(), f"{site.root}/replay")
    landed_df = landing.land_with_risk(
        feed, DollarRates.default(site.spark), *site.folders
    )
    assert collect_sorted(landed_df, "tx_count_5s") == [(2,)] * 6
    assert len(query_starts) == 2, "one query sorts the days and one lands them"
    assert "user_id" in staged_columns and "value" not in staged_columns
    assert not list((site.root / "replay").rglob("*.parquet"))


def test_daily_replay_includes_old_staged_files(site, monkeypatch):
    def run_job():
        feed = DailyFeed(site.feed(), f"{site.root}/replay")
        return collect_sorted(
            landing.land_legacy_payments(feed, *site.folders), "message_id"
        )

    assert run_job() == []
    site.deliver(legacy_message(0), arrival=SECONDS_PER_DAY)
    fail_first_calls(monkeypatch, feeds.storage, "move", times=1)
    with pytest.raises(OSError, match="provoked"):
        run_job()
    for path in get_file_mtimes(site.root / "replay" / "waiting"):
        os.utime(path, (0, path.stat().st_mtime - 30 * SECONDS_PER_DAY))
    site.deliver(legacy_message(0))
    assert run_job() == [(0,), (1,)]


def test_live_job_stops_on_interrupt_and_resumes_on_restart(site, monkeypatch):
    def interrupt_after_first_batch(_seconds):
        if site.spark.streams.active[0].lastProgress:
            signal.raise_signal(signal.SIGINT)

    site.deliver(legacy_message(0))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(feeds, "time", SimpleNamespace(sleep=interrupt_after_first_batch))
        landing.land_legacy_payments(site.feed(interval="1 second"), *site.folders)
    site.deliver(legacy_message(1))
    landed_df = landing.land_legacy_payments(site.feed(), *site.folders)
    assert collect_sorted(landed_df, "message_id") == [(0,), (1,)]


def test_kafka_records_convert_to_messages_with_unique_ids(strained):
    records_df = strained.range(4).selectExpr(
        "binary('u') AS key",
        "binary('{}') AS value",
        "int(id % 2) AS partition",
        "id DIV 2 AS offset",
        "TIMESTAMP '2025-03-09 02:00:00Z' AS timestamp",
    )
    rows = feeds.kafka_records_to_messages(records_df).collect()
    assert len({row.message_id for row in rows}) == 4
    assert {row[1:] for row in rows} == {("u", b"{}", time_at(0))}
    options = feeds.get_kafka_options("broker.test:9092", "payments")
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )


def test_every_message_is_accepted_or_quarantined_once(site):
    accepted_path = f"{site.root}/accepted"
    valid_payload = make_current_message(0, transaction_id="t", amount=1)
    # The truncated and undecodable payloads are synthetic test data.
    for malformed_payload in (valid_payload[:-1], b"\xff\x00"):
        site.deliver(valid_payload, malformed_payload)
        rejected_df = landing.quarantine_invalid_messages(
            site.feed(), accepted_path, *site.folders
        )
    assert collect_sorted(rejected_df, "message_id", "value") == [
        (1, valid_payload[:-1]),
        (3, b"\xff\x00"),
    ]
    assert collect_sorted(
        site.spark.read.parquet(accepted_path), "message_id", "amount"
    ) == [(0, 1), (2, 1)]


def test_deduplication_keeps_earliest_delivery_across_batches(site, monkeypatch):
    def deliver_and_run(amount, arrival, *transaction_ids):
        payloads = [
            make_current_message(0, transaction_id=tx_id, amount=amount)
            for tx_id in transaction_ids
        ]
        site.deliver(*payloads, arrival=arrival)
        deduplicated_df = landing.land_deduplicated_payments(site.feed(), *site.folders)
        return collect_sorted(deduplicated_df, "transaction_id", "message_id", "amount")

    assert deliver_and_run(1, 10, "a", "a", None) == [("a", 0, 1)]
    fail_first_calls(monkeypatch, datasets, "append_load", times=1, after_working=True)
    with pytest.raises(StreamingQueryException, match="provoked"):
        deliver_and_run(2, 400 * SECONDS_PER_DAY, "a", "b")
    assert deliver_and_run(None, 0) == [("a", 0, 1), ("b", 4, 2)]
    assert deliver_and_run(3, 20, "a", "b") == [("a", 0, 1), ("b", 6, 3)]

    output_path, checkpoint_path = site.folders
    landed_rows = collect_sorted(
        site.spark.read.parquet(output_path), "message_id", "supersedes"
    )
    assert landed_rows == [(0, False), (4, False), (6, True)]
    state_df = site.spark.read.format("statestore").load(checkpoint_path)
    state_value_type = dict(state_df.dtypes)["value"]
    assert (
        state_df.count() == 2
        and "string" not in state_value_type
        and "double" not in state_value_type
    )


def test_retried_batch_is_counted_once_in_profiles(site, monkeypatch):
    site.deliver(
        make_current_message(0, amount=1), make_current_message(9, amount=None)
    )
    profiles.maintain_profiles(site.feed(), *site.folders)
    site.deliver(make_current_message(1, amount=2), make_current_message(2, amount=3))
    fail_first_calls(monkeypatch, DeltaTable, "add", times=1, after_working=True)
    with pytest.raises(StreamingQueryException, match="provoked"):
        profiles.maintain_profiles(site.feed(), *site.folders)
    profiles_df = profiles.maintain_profiles(site.feed(), *site.folders)
    assert collect_sorted(profiles_df) == [("u", 4, 3, 2.0, 1.0, 1.0, 3.0, time_at(9))]


def test_verdicts_wait_ten_minutes_for_late_events_after_backlog(site, monkeypatch):
    def deliver_and_run(*seconds):
        site.deliver(*map(legacy_message, seconds))
        verdicts_df = sliding_risk.land_peak_verdicts(site.feed(), *site.folders)
        return collect_sorted(verdicts_df, "event_time", "tx_count_5s")

    backlog_verdicts = [(time_at(0), 2), (time_at(1), 2)]
    assert deliver_and_run(0, 1) == backlog_verdicts
    assert deliver_and_run(2, 100, 101, 600) == backlog_verdicts
    fail_first_calls(monkeypatch, SnapshotTable, "update", times=1)
    with pytest.raises(StreamingQueryException, match="provoked"):
        deliver_and_run(102, 707)
    finalized_verdicts = [
        *backlog_verdicts,
        *[(time_at(second), 3) for second in (2, 100, 101, 102)],
    ]
    assert deliver_and_run() == finalized_verdicts
    assert deliver_and_run(-SECONDS_PER_DAY) == [
        (time_at(-SECONDS_PER_DAY), 1),
        *finalized_verdicts,
    ]


@pytest.mark.parametrize(
    "land", [sliding_risk.land_peak_verdicts, sliding_risk.land_window_verdicts]
)
def test_backlog_verdicts_are_independent_of_batch_boundaries(site, monkeypatch, land):
    rng = random.Random(5)
    for day in range(3):
        seconds = [
            rng.randrange(3) * SECONDS_PER_DAY + rng.randrange(40) / 2
            for _ in range(40)
        ]
        site.deliver(*map(legacy_message, seconds), arrival=day * SECONDS_PER_DAY)

    def run_job(feed, run_name):
        return collect_sorted(
            land(
                feed,
                f"{site.root}/{run_name}/output",
                f"{site.root}/{run_name}/checkpoint",
            )
        )

    single_batch_rows = run_job(site.feed(), "at-once")
    assert len({row[0] for row in single_batch_rows}) == site.delivered
    assert (
        run_job(DailyFeed(site.feed(), f"{site.root}/replay"), "by-day")
        == single_batch_rows
    )
    assert not (site.root / "by-day" / "checkpoint" / "backlog").exists()

    per_file_stream = read_dataset_stream(
        site.spark, site.inbox, maxFilesPerTrigger="1"
    )
    assert (
        run_job(Feed(per_file_stream, "1 second", until_idle=True), "live")
        == single_batch_rows
    )
    fail_first_calls(monkeypatch, datasets, "append_load", times=1, after_working=True)
    fail_first_calls(monkeypatch, SnapshotTable, "update", times=1)
    for _ in range(2):
        with pytest.raises((StreamingQueryException, OSError), match="provoked"):
            run_job(Feed(per_file_stream), "restarted")
    assert run_job(Feed(per_file_stream), "restarted") == single_batch_rows


def test_out_of_order_events_within_allowed_lateness_do_not_change_verdicts(
    site, strained
):
    rng, allowed_lateness = random.Random(4), 20
    payments = [(rng.randrange(400) / 4, rng.choice("aaab")) for _ in range(240)]
    payments.sort(key=lambda payment: payment[0] + rng.choice([0, allowed_lateness]))
    backlog = [(-SECONDS_PER_DAY, "a")]
    flush_batch = [(SECONDS_PER_DAY, "closing")]
    for batch in (
        backlog,
        *(payments[start : start + 60] for start in range(0, 240, 60)),
        flush_batch,
    ):
        site.deliver(*[legacy_message(*payment) for payment in batch])
        incremental_df = sliding_risk.land_peak_verdicts(
            site.feed(), *site.folders, lateness_seconds=allowed_lateness
        )
    single_batch_df = sliding_risk.land_peak_verdicts(
        site.feed(), f"{site.root}/all", f"{site.root}/new"
    )
    assert collect_sorted(incremental_df) == collect_sorted(
        single_batch_df.filter("user_id <> 'closing'")
    )


def test_window_verdicts_are_previewed_once_and_persist_across_restart(site, caplog):
    site.deliver(legacy_message(0, user="watched"), b"")
    with caplog.at_level(logging.INFO, "swipewatch"):
        for _ in range(2):
            verdicts_df = sliding_risk.land_window_verdicts(site.feed(), *site.folders)
    assert collect_sorted(verdicts_df.groupBy("message_id").count()) == [(0, 5), (1, 1)]
    assert caplog.text.count("| watched |") == 5


def test_live_preview_failure_stops_job(site, monkeypatch):
    site.deliver(legacy_message(0))
    fail_first_calls(monkeypatch, sliding_risk.quality, "log_preview", times=1)
    with pytest.raises(StreamingQueryException, match="provoked"):
        sliding_risk.land_window_verdicts(site.feed(interval="1 second"), *site.folders)


def test_sliding_count_is_emitted_once_when_final(site):
    def deliver_and_run(*seconds):
        site.deliver(*map(legacy_message, seconds))
        counts_df = windows.land_final_sliding_counts(site.feed(), *site.folders)
        return collect_sorted(counts_df, "window_end", "tx_count")

    assert deliver_and_run(0, 602) == [(time_at(1), 1), (time_at(2), 1)]
    assert deliver_and_run(-100, 3, 604.999) == [
        (time_at(1), 1),
        (time_at(2), 1),
        (time_at(3), 1),
        (time_at(4), 2),
    ]


def test_payments_before_1970_are_counted(site):
    pre_epoch_offset = -100 * 365 * SECONDS_PER_DAY
    site.deliver(*map(legacy_message, [pre_epoch_offset, pre_epoch_offset + 1, 0]))
    fixed_df = windows.track_fixed_counts(site.feed(), *site.folders)
    assert collect_sorted(fixed_df, "window_start", "tx_count") == [
        (time_at(pre_epoch_offset), 2),
        (time_at(0), 1),
    ]
    sliding_df = windows.land_final_sliding_counts(
        site.feed(), f"{site.root}/all", f"{site.root}/new"
    )
    expected = zip(
        range(pre_epoch_offset - 4, pre_epoch_offset + 2), [1, 2, 2, 2, 2, 1]
    )
    assert collect_sorted(sliding_df, "window_start", "tx_count") == [
        (time_at(s), count) for s, count in expected
    ]


def test_fixed_window_counts_drop_only_late_messages(spark, any_dir):
    windowed_sql = f"""
        SELECT user_id, time_bucket(INTERVAL 5 SECOND, timestamp_ts) AS start, timestamp_ts,
               max(timestamp_ts) OVER (ORDER BY broker_time::DATE
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS frontier
        FROM ({DECODED_LEGACY_PAYMENTS_SQL})
        WHERE user_id IS NOT NULL AND timestamp_ts IS NOT NULL"""
    total_counts = Counter()
    on_time_counts = Counter()
    for user, start, event_time, max_seen_time in (
        r.values() for r in run_duckdb_sql(windowed_sql, any_dir).to_pylist()
    ):
        total_counts[user, start] += 1
        on_time_counts[
            user, start
        ] += max_seen_time is None or max_seen_time - event_time < timedelta(minutes=10)

    rows = stream_late_tolerant_counts(spark, any_dir).collect()
    counts = Counter({(row.user_id, row.window_start): row.tx_count for row in rows})
    assert len(counts) == len(rows) and on_time_counts <= counts <= total_counts
    assert all(row.is_rapid_tx == (row.tx_count > 2) for row in rows)


def test_restart_scores_only_new_rows(site, awkward_dir):
    landed_df = read_table(site.spark, awkward_dir, "landed_features")
    model = TreeEnsemble(
        RISK_FEATURES, 0.0, (Split("is_high_value", 1.0, True, -9.0, 9.0),)
    )
    for run_count in (1, 2):
        site.add(landed_df)
        frauds_df = alerts.land_predicted_frauds(
            site.feed(landed_df.schema), model, *site.folders
        )
        assert (
            frauds_df.count()
            == run_count * landed_df.filter("is_high_value = 1").count()
        )
    with pytest.raises(ValueError, match="is_rapid_tx"):
        missing_feature_feed = site.feed(landed_df.drop("is_rapid_tx").schema)
        alerts.land_predicted_frauds(missing_feature_feed, model, *site.folders)


def test_cumulative_fraud_ratio_does_not_reread_processed_predictions(
    site, awkward_dir
):
    predictions_df = read_table(site.spark, awkward_dir, "stored_predictions")
    site.add(predictions_df.filter("fraud_probability < 0.6"))
    alerts.track_fraud_ratio(site.feed(predictions_df.schema), *site.folders)
    # Deliberately corrupt the processed files so that any attempt to reread them fails.
    for path in get_file_mtimes(site.inbox):
        path.write_bytes(b"no longer readable")
    site.add(predictions_df.filter("fraud_probability >= 0.6"))
    ratios_df = alerts.track_fraud_ratio(
        site.feed(predictions_df.schema), *site.folders
    )
    assert_matches_sql(ratios_df, CUMULATIVE_ALERTS_SQL, awkward_dir)
