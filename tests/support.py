"""Helpers for building input rows and comparing results."""

import json
import math
import tempfile
from bisect import bisect_left, bisect_right
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from swipewatch.sources.tables import MESSAGE_SCHEMA, create_small_df, table_path

START = datetime(2025, 3, 9, 2)


def time_at(seconds):
    """Return START plus ``seconds``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def encode_payload(**fields):
    return json.dumps(fields).encode()


def make_current_message(second, user="u", **fields):
    return encode_payload(
        user_id=user, timestamp_utc=time_at(second).isoformat() + "Z", **fields
    )


def legacy_message(second, user="u", **fields):
    return encode_payload(
        user_id=user, timestamp=f"{time_at(second):%Y-%m-%d %H:%M:%S.%f}", **fields
    )


def make_messages_df(spark, values, first_id=0, arrival_seconds=0):
    rows = [
        (first_id + n, None, value, time_at(arrival_seconds))
        for n, value in enumerate(values)
    ]
    return create_small_df(spark, rows, MESSAGE_SCHEMA)


def fail_first_calls(monkeypatch, target, name, times, after_working=False):
    """Patch a function to raise OSError on its first ``times`` calls.

    If ``after_working`` is true, the original function runs before the error is raised.
    Returns a list that records the positional arguments of every call.
    """
    original, calls = getattr(target, name), []

    def flaky_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) > times:
            return original(*args, **kwargs)
        if after_working:
            original(*args, **kwargs)
        raise OSError("provoked by the test")

    monkeypatch.setattr(target, name, flaky_wrapper)
    return calls


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def to_sorted_tuples(rows):
    """Return the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df, *columns):
    return to_sorted_tuples((df.select(*columns) if columns else df).collect())


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result.

    Row and column order are ignored, and doubles are compared with a small tolerance.
    """
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows
    columns = sorted(types, key=lambda name: types[name] == "double")
    sorted_tables = [
        to_sorted_tuples(zip(*(table[name].to_pylist() for name in columns)))
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"


def roc_auc(labelled_scores):
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count as half)."""
    pairs = list(labelled_scores)
    negatives = sorted(score for label, score in pairs if label == 0)
    positives = [score for label, score in pairs if label == 1]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def f1_by_threshold(labelled_scores):
    """Return the F1 at each distinct score threshold, predicting 1 where score >= threshold."""
    pairs = sorted(labelled_scores, key=lambda pair: -pair[1])
    positives = sum(label for label, _ in pairs)
    true_positives = 0
    f1 = {}
    for predicted_positives, (label, score) in enumerate(pairs, start=1):
        true_positives += label
        f1[score] = 2 * true_positives / (predicted_positives + positives)
    return f1


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark):
    """Yield a Counter of file scans and shuffled rows for the block's jobs, populated on exit."""
    totals = Counter()
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, log_dir):
            yield totals
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_text().splitlines()
        ]
    for event in events:
        if event["Event"] == "SparkListenerStageCompleted":
            rdd_infos = event["Stage Info"]["RDD Info"]
            totals["file_scans"] += sum(
                rdd_info["Name"] == "FileScanRDD" for rdd_info in rdd_infos
            )
        elif metrics := event.get("Task Metrics"):
            totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


@contextmanager
def _capture_event_log(spark, folder):
    """Write the Spark event log to ``folder`` while the context is active."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(Path(folder).as_uri()),
        conf,
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
