"""Streaming jobs that score legacy-schema messages with the three-flag rules over sliding windows.

A message can only be scored once its windows are complete. A Spark watermark would delay the last
minutes of a backlog until newer payments arrive, and would send the whole backlog through the state
store five times. Instead, these jobs first stage the backlog (all data available at first startup,
however many batches it spans) and score it as a whole. After that, they buffer each message until
the allowed lateness has elapsed, in a table that only ever holds those last minutes. Messages that
arrive even later are still written, but their window counts can only include rows that are still
buffered at that point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import clock
from swipewatch.functions.arithmetic import all_not_null
from swipewatch.functions.rules import THREE_FLAG_RULES, THREE_FLAGS, RiskRules
from swipewatch.operators import quality, risk
from swipewatch.sources import datasets, messages, storage
from swipewatch.sources.versions import SnapshotTable
from swipewatch.streaming.feeds import (
    Feed,
    foreach_batch,
    read_recursive_stream,
    running,
)
from swipewatch.streaming.landing import SHOWN_ROWS
from swipewatch.streaming.windows import LATENESS_SECONDS

WINDOW_RISK_SCHEMA = (
    "message_id bigint, window_start timestamp_ntz, transaction_id string, user_id string, "
    "amount double, currency string, country string, type string, event_time timestamp_ntz, "
    "is_high_value int, is_foreign_tx int, tx_count_5s bigint, is_rapid_tx int, "
    "is_rapid_tx_flag boolean, flag_score int, is_fraudulent boolean"
)
PEAK_RISK_SCHEMA = (
    "message_id bigint, transaction_id string, user_id string, event_time timestamp_ntz, "
    "tx_count_5s bigint, flag_score int, is_fraudulent boolean"
)


def land_window_verdicts(
    feed: Feed,
    output: str,
    checkpoint: str,
    rules: RiskRules = THREE_FLAG_RULES,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append one verdict per message and sliding window, and log a live preview.

    The preview is a second query that streams from the output folder, so nothing is recomputed.
    """
    spark = feed.stream.sparkSession

    def log_batch(batch: DataFrame, _load_id: str) -> None:
        quality.log_preview(batch, "Latest verdicts", SHOWN_ROWS)

    storage.make_folder(spark, output)
    preview = read_recursive_stream(
        spark, output, WINDOW_RISK_SCHEMA, ignoreMissingFiles="true"
    ).select(
        "event_time",
        "user_id",
        "amount",
        "country",
        *THREE_FLAGS,
        "flag_score",
        "is_fraudulent",
    )
    with running(foreach_batch(preview, log_batch, f"{checkpoint}/view")) as query:
        score_fn = risk.window_verdicts
        _land_when_complete(
            feed, score_fn, output, checkpoint, rules, lateness_seconds, [query]
        )
        query.processAllAvailable()
    return datasets.read_dataset(spark, output, WINDOW_RISK_SCHEMA)


def land_peak_verdicts(
    feed: Feed,
    output: str,
    checkpoint: str,
    rules: RiskRules = THREE_FLAG_RULES,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append one verdict per message, based on its sliding window with the most transactions."""
    _land_when_complete(
        feed, risk.peak_verdicts, output, checkpoint, rules, lateness_seconds
    )
    return datasets.read_dataset(feed.stream.sparkSession, output, PEAK_RISK_SCHEMA)


def _land_when_complete(
    feed: Feed,
    score_fn: Callable[[DataFrame, str, RiskRules], DataFrame],
    output: str,
    checkpoint: str,
    rules: RiskRules,
    lateness_seconds: int,
    other_queries: Sequence[StreamingQuery] = (),
) -> None:
    """Run the feed and write each message's ``score_fn`` result once its windows are complete.

    The first version of the buffer table marks the backlog as processed.
    """
    spark = feed.stream.sparkSession
    window_seconds = rules.velocity.seconds
    columns = ["message_id", *messages.LEGACY_FIELDS, "timestamp_ts"]
    feed = feed.decoded(messages.decode_legacy_payments, columns)
    payments = feed.stream.withColumnRenamed("timestamp_ts", "event_time")
    payments = payments.withColumn("landed", lit(False))
    buffer = SnapshotTable(spark, f"{checkpoint}/held", payments.schema, retention=1)
    event_sec = when(all_not_null(["user_id"]), clock.epoch_second(col("event_time")))
    query_checkpoint = f"{checkpoint}/progress"

    def score_and_write(df: DataFrame, load_id: str, is_backlog: bool) -> None:
        cutoff = (df.agg(F.max(event_sec)).first()[0] or 0) - lateness_seconds
        is_final = (
            lit(is_backlog)
            | event_sec.isNull()
            | (event_sec + window_seconds <= cutoff)
        )
        verdicts = score_fn(df, "event_time", rules).filter(is_final & ~col("landed"))
        datasets.append_load(verdicts.drop("landed"), output, load_id)
        # Retain written messages for as long as they can share a window with a pending message.
        retained_df = df.filter(event_sec + 2 * window_seconds > cutoff)
        buffer.update(
            retained_df.withColumn("landed", col("landed") | is_final), load_id
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if buffer.last_change() != load_id:
            with storage.cached(batch.unionByName(buffer.read())) as union_df:
                score_and_write(union_df, load_id, is_backlog=False)

    def process_backlog(staging_dir: str) -> None:
        def stage_batch(batch: DataFrame, load_id: str) -> None:
            datasets.append_load(batch, staging_dir, load_id)

        feed.drain(
            foreach_batch(payments, stage_batch, query_checkpoint), other_queries
        )
        if load_dirs := datasets.load_folders(spark, staging_dir, "*"):
            query_id = load_dirs[0].rpartition("=")[2].rpartition("-")[0]
            backlog = datasets.read_dataset(spark, staging_dir, payments.schema)
            score_and_write(backlog, f"{query_id}-backlog", is_backlog=True)

    storage.make_folder(spark, output)
    backlog_pending = buffer.last_change() is None
    if backlog_pending:
        with storage.staging_folder(spark, checkpoint, "backlog") as staging_dir:
            process_backlog(staging_dir)
    if feed.interval or not backlog_pending:
        feed.run(
            foreach_batch(payments, process_batch, query_checkpoint), other_queries
        )
