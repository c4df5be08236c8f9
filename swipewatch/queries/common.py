"""Helpers and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from swipewatch.operators.currency import DollarRates
from swipewatch.operators.features import BURST_FEATURES, RISK_FEATURES
from swipewatch.sources.tables import SCHEMAS, read_table, table_path
from swipewatch.streaming.feeds import DailyFeed, Feed, read_dataset_stream


def read_fx_rates(spark: SparkSession, data_dir: str) -> DollarRates:
    """Read the exchange rates from ``data_dir``."""
    return DollarRates(read_table(spark, data_dir, "fx_rates"))


def backlog(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Read a stored table as a bounded stream."""
    return Feed(read_dataset_stream(spark, table_path(data_dir, table), SCHEMAS[table]))


def create_daily_feed(
    spark: SparkSession, data_dir: str, table: str, work_dir: str
) -> DailyFeed:
    """Create a stream that replays a stored message table with one batch per arrival day."""
    return DailyFeed(backlog(spark, data_dir, table), f"{work_dir}/replay")


def _decoded_sql(table: str, extra_columns: str) -> str:
    return f"""
        SELECT message_id, broker_time, value, body IS NOT NULL AS well_formed,
               body ->> 'transaction_id' AS transaction_id, body ->> 'user_id' AS user_id,
               CASE WHEN json_type(body -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (body ->> 'amount')::DOUBLE END AS amount,
               body ->> 'currency' AS currency, body ->> 'country' AS country,
               body ->> 'type' AS type, {extra_columns}
        FROM (SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT'
                             THEN decode(value)::JSON END AS body
              FROM {table})"""


DECODED_PAYMENTS_SQL = _decoded_sql(
    "tx_messages",
    r"""body ->> 'merchant' AS merchant,
        CASE WHEN regexp_full_match(body ->> 'timestamp_utc',
                                    '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
             THEN try_cast(body ->> 'timestamp_utc' AS TIMESTAMP)
             WHEN regexp_full_match(body ->> 'timestamp_utc',
                                    '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN make_timestamp(epoch_us(try_cast(body ->> 'timestamp_utc' AS TIMESTAMPTZ)))
        END AS timestamp_utc""",
)

DECODED_LEGACY_PAYMENTS_SQL = _decoded_sql(
    "legacy_messages",
    r"""body ->> 'timestamp' AS timestamp_text,
        CASE WHEN regexp_full_match(body ->> 'timestamp',
                                    '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}')
             THEN try_cast(body ->> 'timestamp' AS TIMESTAMP) END AS timestamp_ts""",
)

PAYMENTS_WITH_USER_AND_TIME_SQL = """
    SELECT * FROM card_transactions WHERE user_id IS NOT NULL AND timestamp_ts IS NOT NULL"""

COMPLETE_PAYMENTS_SQL = f"""{PAYMENTS_WITH_USER_AND_TIME_SQL}
    AND transaction_id IS NOT NULL AND amount IS NOT NULL"""

IS_FOREIGN_SQL = (
    "coalesce(currency <> 'USD' AND country NOT IN ('USA', 'UK'), false)::INT"
)

BURST_FEATURES_SQL = f"""
    SELECT *, (user_tx_count > 5)::INT AS rapid_transaction
    FROM (SELECT *, hour(timestamp_ts)::INT AS hour_of_day,
                 dayofweek(timestamp_ts)::INT + 1 AS day_of_week,
                 coalesce(type = 'purchase', false)::INT AS type_index,
                 time_bucket(INTERVAL 5 MINUTE, timestamp_ts) AS window_start,
                 count(*) OVER (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, timestamp_ts))
                     AS user_tx_count
          FROM ({COMPLETE_PAYMENTS_SQL}))"""

RISK_FEATURES_SQL = """
    SELECT *, hour(event_time)::INT AS hour_of_day, dayofweek(event_time)::INT + 1 AS day_of_week
    FROM landed_features"""

ZERO_FILLED_SQL = ", ".join(f"coalesce({name}, 0) AS {name}" for name in RISK_FEATURES)


def scaled_sql(fit_relation: str) -> str:
    """Build a select list dividing each burst feature by its sample stddev in ``fit_relation``."""
    return ", ".join(
        f"coalesce({name} / nullif((SELECT stddev_samp({name}) FROM {fit_relation}), 0), 0)"
        f" AS scaled_{name}"
        for name in BURST_FEATURES
    )


def sliding_pairs_sql(payments_sql: str) -> str:
    """Build SQL that explodes each payment into five sliding windows with per-user counts.

    Payments with a null user or timestamp are excluded.
    """
    return f"""
        SELECT *, count(*) OVER (PARTITION BY user_id, window_start) AS tx_count
        FROM (SELECT *, date_trunc('second', timestamp_ts) - to_seconds(unnest(range(5)))
                     AS window_start
              FROM ({payments_sql}) WHERE user_id IS NOT NULL AND timestamp_ts IS NOT NULL)"""


def five_flags_sql(
    payments_sql: str, time_column: str, partition_by: str = "user_id"
) -> str:
    """Build SQL that adds local time, the five flags, the flag score and the label to payments.

    ``partition_by`` must end with the user column.
    """
    return f"""
        SELECT *, (flag_score >= 4)::INT AS is_fraudulent FROM (
        SELECT *, is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant
                  + is_amount_anomaly AS flag_score FROM (
        SELECT *, event_time::DATE AS event_date,
               coalesce(amount_usd > 7000, false)::INT AS is_high_value,
               {IS_FOREIGN_SQL} AS is_foreign_tx,
               (tx_count_5s > 2)::INT AS is_rapid_tx,
               coalesce(merchant_count_user <= 1, false)::INT AS is_new_merchant,
               coalesce(std_amount_user > 0 AND amount > avg_amount_user + 3 * std_amount_user,
                        false)::INT AS is_amount_anomaly FROM (
        SELECT p.*, {time_column} + INTERVAL 8 HOUR AS event_time,
               amount * coalesce(rate, 1) AS amount_usd,
               CASE WHEN user_id IS NOT NULL AND {time_column} IS NOT NULL THEN
                   count(*) OVER (PARTITION BY {partition_by}, time_bucket(INTERVAL 5 SECOND, {time_column}))
               END AS tx_count_5s,
               CASE WHEN user_id IS NOT NULL THEN avg(amount) OVER (PARTITION BY {partition_by})
               END AS avg_amount_user,
               CASE WHEN user_id IS NOT NULL THEN stddev_samp(amount) OVER (PARTITION BY {partition_by})
               END AS std_amount_user,
               CASE WHEN user_id IS NOT NULL AND merchant IS NOT NULL THEN
                   count(*) OVER (PARTITION BY {partition_by}, merchant)
               END AS merchant_count_user
        FROM ({payments_sql}) p LEFT JOIN fx_rates r ON p.currency = r.currency)))"""


def tree_probability_sql(relation: str, stage: str) -> str:
    """Build SQL that scores ``relation`` with the latest tree model in ``stage``.

    The query returns ``row_no`` and ``probability``.
    """
    feature_cases = " ".join(f"WHEN '{name}' THEN r.{name}" for name in RISK_FEATURES)
    return f"""
        WITH RECURSIVE
        model AS (SELECT * FROM model_versions
                  WHERE model_name = 'card_risk_trees' AND stage = '{stage}'
                  ORDER BY model_version DESC LIMIT 1),
        nodes AS (SELECT * FROM tree_nodes WHERE model_id = (SELECT model_id FROM model)),
        path AS (
            SELECT row_no, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no,
                   0 AS node_no
            FROM {relation}
            UNION ALL
            SELECT row_no, tree_no,
                   if(coalesce(CASE n.feature {feature_cases} END < n.node_value, n.null_left),
                      n.left_no, n.right_no)
            FROM path JOIN nodes n USING (tree_no, node_no) JOIN {relation} r USING (row_no)
            WHERE n.feature <> 'leaf')
        SELECT row_no,
               1 / (1 + exp(-(SELECT intercept FROM model) - sum(node_value))) AS probability
        FROM path JOIN nodes USING (tree_no, node_no) WHERE feature = 'leaf' GROUP BY row_no"""


# Opens a WITH clause whose `scored` CTE holds every landed row with its Production score.
PRODUCTION_SCORES_SQL = f"""
    WITH featured AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM ({RISK_FEATURES_SQL})),
    scored AS (
        SELECT * FROM featured JOIN ({tree_probability_sql("featured", "Production")})
        USING (row_no))"""
