"""Batch and streaming queries for per-user payment velocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.rules import SHORT_VELOCITY_LIMIT, LONG_VELOCITY_LIMIT
from swipewatch.operators import quality, risk, velocity
from swipewatch.queries.common import (
    COMPLETE_PAYMENTS_SQL,
    DECODED_LEGACY_PAYMENTS_SQL,
    IS_FOREIGN_SQL,
    PAYMENTS_WITH_USER_AND_TIME_SQL,
    backlog,
    create_daily_feed,
    sliding_pairs_sql,
)
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table
from swipewatch.streaming import sliding_risk, windows

_TIME_COLUMN = "timestamp_ts"
_ID_COLUMNS = ("transaction_id", "user_id", _TIME_COLUMN)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").select(*_ID_COLUMNS)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's payments in 5-second windows with a 1-second slide.

    Empty windows are omitted. Windows with more than two payments are flagged as rapid.
    """
    return velocity.count_sliding_windows(_read_payments(spark, data_dir), _TIME_COLUMN)


def _sliding_counts_sql(payments_sql: str) -> str:
    return f"""
        SELECT DISTINCT user_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
               tx_count, (tx_count > 2)::INT AS is_rapid_tx
        FROM ({sliding_pairs_sql(payments_sql)})"""


SLIDING_COUNTS_SQL = _sliding_counts_sql(PAYMENTS_WITH_USER_AND_TIME_SQL)


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's payments in 5-second and 5-minute tumbling windows.

    A window is flagged as rapid above two payments in 5 seconds, or above five in 5 minutes.
    """
    return velocity.count_fixed_windows(_read_payments(spark, data_dir), _TIME_COLUMN)


FIXED_COUNTS_SQL = f"""
    SELECT window_seconds, user_id,
           time_bucket(to_seconds(window_seconds), timestamp_ts) AS window_start,
           count(*) AS tx_count, (count(*) > if(window_seconds = 5, 2, 5))::INT AS is_rapid
    FROM (SELECT *, unnest([5, 300]) AS window_seconds FROM ({PAYMENTS_WITH_USER_AND_TIME_SQL}))
    GROUP BY 1, 2, 3"""


def velocity_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to 5-second window counts using inclusive bounds, as legacy datasets do.

    Payments on a window boundary match both adjacent windows, so they can appear twice.
    """
    with_counts = velocity.with_closed_window_counts(
        _read_payments(spark, data_dir),
        _TIME_COLUMN,
        SHORT_VELOCITY_LIMIT.seconds,
        "tx_count_5s",
    )
    return with_counts.withColumn(
        "is_rapid_tx", SHORT_VELOCITY_LIMIT.exceeded_by(col("tx_count_5s"))
    )


CLOSED_WINDOW_COUNTS_SQL = f"""
    SELECT transaction_id, p.user_id, timestamp_ts, window_start,
           tx_count AS tx_count_5s, is_rapid AS is_rapid_tx
    FROM card_transactions p
    LEFT JOIN (SELECT * FROM ({FIXED_COUNTS_SQL}) WHERE window_seconds = 5) w
        ON p.user_id = w.user_id
        AND timestamp_ts BETWEEN window_start AND window_start + INTERVAL 5 SECOND"""


def peak_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's peak sliding window count, flagging bursts tumbling windows miss."""
    is_rapid_sliding, is_rapid_fixed = (
        SHORT_VELOCITY_LIMIT.exceeded_by(col(name))
        for name in ("peak_count", "fixed_count")
    )
    peaks = velocity.with_peak_count(
        _read_payments(spark, data_dir), _TIME_COLUMN, SHORT_VELOCITY_LIMIT.seconds
    )
    return peaks.withColumns(
        {
            "is_rapid_tx": is_rapid_sliding,
            "missed_by_fixed": is_rapid_sliding > is_rapid_fixed,
        }
    )


PEAK_COUNTS_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM card_transactions),
    peaks AS (
        SELECT row_no, max(tx_count) AS peak,
               max(tx_count) FILTER (second(window_start) % 5 = 0) AS fixed
        FROM ({sliding_pairs_sql("SELECT * FROM numbered")}) GROUP BY row_no)
    SELECT transaction_id, user_id, timestamp_ts, coalesce(peak, 1) AS peak_count,
           coalesce(fixed, 1) AS fixed_count, (peak_count > 2)::INT AS is_rapid_tx,
           peak_count > 2 AND fixed_count <= 2 AS missed_by_fixed
    FROM numbered LEFT JOIN peaks USING (row_no)"""


def user_window_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete payment with a summary of all of its user's 5-minute windows.

    Joining payments to windows on the user alone causes row fan-out. This summarises that join's
    output for each payment without materialising it.
    """
    payments = quality.filter_complete_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    return velocity.with_user_window_summary(
        payments.select(*_ID_COLUMNS), _TIME_COLUMN
    )


USER_WINDOW_SUMMARY_SQL = f"""
    WITH payments AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp_ts) AS window_start
        FROM ({COMPLETE_PAYMENTS_SQL})),
    counts AS (SELECT user_id, window_start, count(*) AS own_tx_count FROM payments GROUP BY ALL),
    users AS (
        SELECT user_id, count(*) AS paired_windows,
               count(*) FILTER (own_tx_count > 5) AS rapid_windows,
               max(own_tx_count) AS peak_tx_count
        FROM counts GROUP BY ALL)
    SELECT transaction_id, user_id, timestamp_ts, own_tx_count, users.* EXCLUDE (user_id)
    FROM payments JOIN counts USING (user_id, window_start) JOIN users USING (user_id)"""


def rolling_five_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's trailing 5-minute count at each payment, with no lookahead."""
    with_counts = velocity.with_rolling_count(
        _read_payments(spark, data_dir),
        _TIME_COLUMN,
        LONG_VELOCITY_LIMIT.seconds,
        "user_tx_count",
    )
    return with_counts.withColumn(
        "rapid_transaction", LONG_VELOCITY_LIMIT.exceeded_by(col("user_tx_count"))
    )


ROLLING_COUNTS_SQL = """
    SELECT *, (user_tx_count > 5)::INT AS rapid_transaction
    FROM (SELECT transaction_id, user_id, timestamp_ts,
                 if(user_id IS NULL OR timestamp_ts IS NULL, 0, count(*) OVER recent)
                     AS user_tx_count
          FROM card_transactions
          WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(timestamp_ts)
                            RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW))"""


def rapid_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping rapid windows into burst episodes for review."""
    return velocity.find_burst_episodes(_read_payments(spark, data_dir), _TIME_COLUMN)


BURST_EPISODES_SQL = f"""
    WITH rapid AS (
        SELECT *, window_start > lag(window_end) OVER (PARTITION BY user_id ORDER BY window_start)
               AS after_gap
        FROM ({SLIDING_COUNTS_SQL}) WHERE is_rapid_tx = 1),
    episodes AS (
        SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
               count(*) AS rapid_windows, max(tx_count) AS peak_count
        FROM (SELECT *, count(*) FILTER (after_gap)
                        OVER (PARTITION BY user_id ORDER BY window_start) AS episode FROM rapid)
        GROUP BY user_id, episode)
    SELECT e.*, count(*) AS tx_count
    FROM episodes e JOIN card_transactions p ON p.user_id = e.user_id
        AND timestamp_ts >= episode_start AND timestamp_ts < episode_end
    GROUP BY ALL"""


def sliding_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud verdict, based on three risk flags, per stored payment and sliding window."""
    payments = read_table(spark, data_dir, "card_transactions").drop("type", "merchant")
    return risk.window_verdicts(payments, _TIME_COLUMN)


def _window_risk_sql(payments_sql: str, join_key: str, columns: str) -> str:
    """Build SQL that selects ``columns`` and a fraud verdict per payment and window.

    ``join_key`` must be unique in the result of ``payments_sql``.
    """
    return f"""
        WITH payments AS MATERIALIZED ({payments_sql})
        SELECT {columns}, window_start, coalesce(amount > 400, false)::INT AS is_high_value,
               {IS_FOREIGN_SQL} AS is_foreign_tx, coalesce(tx_count, 1) AS tx_count_5s,
               (tx_count_5s > 2)::INT AS is_rapid_tx, tx_count_5s > 2 AS is_rapid_tx_flag,
               is_high_value + is_foreign_tx + is_rapid_tx AS flag_score,
               flag_score >= 2 AS is_fraudulent
        FROM payments LEFT JOIN (
            SELECT {join_key}, window_start, tx_count
            FROM ({sliding_pairs_sql("SELECT * FROM payments")})) USING ({join_key})"""


STORED_WINDOW_RISK_SQL = _window_risk_sql(
    "SELECT *, row_number() OVER () AS row_no FROM card_transactions",
    "row_no",
    "transaction_id, user_id, amount, currency, country, timestamp_ts",
)


def stream_sliding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream legacy messages and emit a three-flag fraud verdict per message and sliding window.

    Each message produces five rows, or one if its user or timestamp is null. A second query
    displays the verdicts as they are written.
    """
    folder = create_unique_folder(spark, "verdicts")
    feed = backlog(spark, data_dir, "legacy_messages")
    return sliding_risk.land_window_verdicts(
        feed, f"{folder}/verdicts", f"{folder}/checkpoint"
    )


WINDOW_RISK_SQL = _window_risk_sql(
    DECODED_LEGACY_PAYMENTS_SQL,
    "message_id",
    """message_id, transaction_id, user_id, amount, currency, country, type,
       timestamp_ts AS event_time""",
)


def stream_peak_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream legacy messages and emit one three-flag verdict each, using its peak window count."""
    folder = create_unique_folder(spark, "peaks")
    feed = backlog(spark, data_dir, "legacy_messages")
    return sliding_risk.land_peak_verdicts(
        feed, f"{folder}/verdicts", f"{folder}/checkpoint"
    )


PEAK_RISK_SQL = f"""
    SELECT message_id, transaction_id, user_id, event_time, max(tx_count_5s) AS tx_count_5s,
           max(flag_score) AS flag_score, bool_or(is_fraudulent) AS is_fraudulent
    FROM ({WINDOW_RISK_SQL}) GROUP BY ALL"""


def stream_final_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream legacy messages and emit counts for finalised sliding windows.

    A window is final once the watermark, ten minutes behind the latest payment, reaches its end.
    Open windows remain in the checkpointed state.
    """
    folder = create_unique_folder(spark, "final-counts")
    feed = backlog(spark, data_dir, "legacy_messages")
    return windows.land_final_sliding_counts(
        feed, f"{folder}/counts", f"{folder}/checkpoint"
    )


FINAL_SLIDING_COUNTS_SQL = f"""
    WITH payments AS (SELECT * FROM ({DECODED_LEGACY_PAYMENTS_SQL}) WHERE user_id IS NOT NULL)
    SELECT * FROM ({_sliding_counts_sql("SELECT * FROM payments")})
    WHERE window_end <= (SELECT max(timestamp_ts) - INTERVAL 10 MINUTE FROM payments)"""


def stream_late_tolerant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream legacy messages by day into tumbling window counts with a 10-minute watermark.

    Expired windows are evicted to bound the state size, and late messages for them are dropped.
    """
    folder = create_unique_folder(spark, "running-counts")
    feed = create_daily_feed(spark, data_dir, "legacy_messages", folder)
    return windows.track_fixed_counts(feed, f"{folder}/counts", f"{folder}/checkpoint")
