"""End-to-end tests that run CLI commands in sequence on a workspace, as a scheduler would."""

import subprocess
import sys
from pathlib import Path

import pytest

from swipewatch import cli
from swipewatch.models.run_log import RunLog
from swipewatch.queries.preparation import CLASS_WEIGHTS_SQL
from swipewatch.sources.tables import table_path
from tests.support import assert_matches_sql, read_table_rows, collect_sorted


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_command(*argv):
        assert cli.main(argv) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_ingestion_to_alert(spark, run, data_dir, folder):
    for _ in range(2):
        run("land", folder, "--messages", table_path(data_dir, "tx_messages"))
    assert "null_count" in run("inspect", folder)
    assert "best_threshold" in run("train", folder, "--model", "trees")
    assert "Production" in run("promote", folder, "--model", "trees")
    run(
        "score",
        folder,
        "--model",
        "trees",
        "--run-time",
        "2025-04-01",
        "--threshold",
        "trained",
    )
    predictions_df = spark.read.parquet(f"{folder}/predictions/run_date=2025-04-01")
    assert predictions_df.count() == len(read_table_rows(data_dir, "tx_messages"))
    assert "true" in run("monitor", folder, "--alert-ratio", "0")
    assert run("runs", folder).count("FINISHED") == 2


def test_pipeline_from_legacy_ingestion_to_logistic_predictions(
    spark, run, awkward_dir, folder
):
    run(
        "land-legacy",
        folder,
        "--messages",
        table_path(awkward_dir, "legacy_messages"),
        "--by-day",
    )
    assert "weighted_f1" in run("train-logistic", folder)
    ((run_id,),) = collect_sorted(RunLog(spark, f"{folder}/tracking").runs(), "run_id")
    run(
        "score-logistic",
        folder,
        "--run-id",
        run_id,
        "--predictions",
        f"{folder}/elsewhere",
    )
    run("score-logistic", folder, "--run-id", run_id, "--payments", f"{folder}/landed")
    prepared_predictions = collect_sorted(spark.read.parquet(f"{folder}/elsewhere"))
    assert (
        len(prepared_predictions)
        == spark.read.parquet(f"{folder}/model_ready").count()
        > 0
    )
    assert (
        collect_sorted(spark.read.parquet(f"{folder}/predictions"))
        == prepared_predictions
    )


def test_stream_appends_to_backfilled_data(spark, run, awkward_dir, folder):
    payments_path, rates_path, messages_path = (
        table_path(awkward_dir, name)
        for name in ("card_transactions", "fx_rates", "tx_messages")
    )
    run("backfill", folder, "--payments", payments_path, "--rates", rates_path)
    assert "hour_of_day" in run("prepare", folder)
    run(
        "run-all",
        folder,
        "--messages",
        messages_path,
        "--source-option",
        "maxFilesPerTrigger=1",
    )
    backfill_count, stream_count = (
        spark.read.parquet(path).count() for path in (payments_path, messages_path)
    )
    predictions_df = spark.read.parquet(f"{folder}/predictions")
    counts_df = predictions_df.selectExpr("count(*)", "count(DISTINCT message_id)")
    assert counts_df.first() == (backfill_count + stream_count, stream_count)
    run("compact", folder, "--output", f"{folder}/compacted")
    assert (
        spark.read.parquet(f"{folder}/compacted").count()
        == backfill_count + stream_count
    )


def test_standalone_commands(run, awkward_dir, folder):
    legacy_path = table_path(awkward_dir, "legacy_messages")
    assert "|25 " in run("check-storage", folder, "--rows", "25")
    assert "window_start" in run("judge-windows", folder, "--messages", legacy_path)


def test_runs_query_by_name(spark, run, awkward_dir, folder):
    run("query", "class_weights", awkward_dir, "--output", f"{folder}/weights")
    assert_matches_sql(
        spark.read.parquet(f"{folder}/weights"), CLASS_WEIGHTS_SQL, awkward_dir
    )
    with pytest.raises(SystemExit):
        run("query", "read_table", awkward_dir)


def test_module_entry_point_creates_spark_session(awkward_dir):
    command = [
        "--conf",
        "spark.sql.shuffle.partitions=2",
        "query",
        "roc_auc_exact",
        awkward_dir,
    ]
    stdout = subprocess.check_output(
        [sys.executable, "-m", "swipewatch", *command],
        cwd=Path(cli.__file__).parents[1],
        text=True,
        timeout=300,
    )
    assert "|model_id|positives|negatives|roc_auc" in stdout
