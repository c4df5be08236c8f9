"""Spark session setup for the fraud detection jobs."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from swipewatch.sources import storage

PACKAGE_ARCHIVE = "swipewatch-sources.zip"

_SHIP_PACKAGE_LOCK = threading.Lock()

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of each column takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A multi-job pipeline generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Keep window state on disk so that a large backlog cannot exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_object_store_settings(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Return S3A settings for the self-hosted object store at ``AWS_ENDPOINT_URL``, if set.

    Credentials are left to S3A's own provider chain, so they never enter Spark's configuration.
    """
    endpoint = environment.get("AWS_ENDPOINT_URL")
    if not endpoint:
        return {}
    ssl_enabled = not endpoint.startswith("http://")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl_enabled).lower(),
    }


def build_session(
    app_name: str = "swipewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` override all defaults, and the cluster config overrides :data:`SQL_DEFAULTS`.
    """
    settings = dict(settings or {})
    conf = SparkConf().setAppName(app_name)
    conf.setAll(
        list((STARTUP_DEFAULTS | get_object_store_settings() | settings).items())
    )
    active_conf = SparkContext.getOrCreate(conf).getConf()
    missing_defaults = {
        key: value
        for key, value in SQL_DEFAULTS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults | settings).getOrCreate()


@contextmanager
def sql_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installing it.

    This is a no-op if the package was already shipped or was itself submitted as an archive.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        is_shipped = any(name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles)
        if package_dir.is_dir() and not is_shipped:
            archive_path = (
                f"{storage.create_unique_folder(spark, 'sources')}/{PACKAGE_ARCHIVE}"
            )
            storage.write_bytes(spark, archive_path, _zip_sources(package_dir))
            sc.addPyFile(archive_path)


def _zip_sources(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
