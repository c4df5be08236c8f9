"""Streaming sources and the triggers that split them into micro-batches.

A job builds its query on ``feed.stream`` and passes it to ``feed.run``. The same job can therefore
consume a Kafka topic, process a stored backlog, or replay that backlog one day at a time.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from swipewatch.functions import clock
from swipewatch.sources import datasets, storage
from swipewatch.sources.tables import MESSAGE_SCHEMA

log = logging.getLogger(__name__)

# Number of low bits of a message id that hold the Kafka offset. The high bits hold the partition.
_OFFSET_BITS = 48

_POLL_SECONDS = 0.05


class Feed:
    """A streaming DataFrame and its trigger settings.

    Without an ``interval``, a run processes all available data and stops, using a single batch
    unless the source limits batch size. With an interval such as '30 seconds', it triggers batches
    at that rate until interrupted or, if ``until_idle`` is set, until there is no new data.
    """

    def __init__(
        self, stream: DataFrame, interval: str | None = None, until_idle: bool = False
    ):
        self.stream = stream
        self.interval = interval
        self.until_idle = until_idle

    def decoded(
        self, decode: Callable[[DataFrame], DataFrame], columns: Sequence[str]
    ) -> Feed:
        """Return a copy of this feed that applies ``decode`` and then selects ``columns``."""
        return Feed(
            decode(self.stream).select(*columns), self.interval, self.until_idle
        )

    def drain(
        self, writer: DataStreamWriter, other_queries: Sequence[StreamingQuery] = ()
    ) -> None:
        """Like :meth:`run`, but stop after the available data, ignoring the trigger interval."""
        (Feed(self.stream) if self.interval else self).run(writer, other_queries)

    def run(
        self, writer: DataStreamWriter, other_queries: Sequence[StreamingQuery] = ()
    ) -> None:
        """Run the query until it terminates. Raise if it or any of ``other_queries`` fails."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with running(writer.trigger(**trigger)) as query:
            if self.until_idle:
                query.processAllAvailable()
                return
            # Poll, because an interrupt during a blocking JVM call would break the Py4J connection.
            while query.isActive and all(other.isActive for other in other_queries):
                time.sleep(_POLL_SECONDS)
            _raise_if_failed([*other_queries, query])


class DailyFeed(Feed):
    """A feed that replays a backlog in date order, with one batch per day.

    A single pass partitions new backlog rows by day, keeping only the decoded columns the job
    requested. The partitions are then moved one at a time into the source folder of a single
    running query, and deleted once all are processed. Keep ``folder`` together with the job's
    checkpoint, which references its files: a restart resumes from the interrupted day.
    """

    def __init__(self, backlog: Feed, folder: str, arrival: str = "broker_time"):
        self._backlog = backlog
        self._folder = folder
        self._arrival = arrival
        spark = backlog.stream.sparkSession
        source_dir = f"{folder}/released"
        storage.make_folder(spark, source_dir)
        # With the default maxFileAge, the file source would skip days staged over a week earlier.
        super().__init__(
            read_recursive_stream(
                spark, source_dir, backlog.stream.schema, maxFileAge="36500d"
            )
        )

    def decoded(
        self, decode: Callable[[DataFrame], DataFrame], columns: Sequence[str]
    ) -> Feed:
        staged_columns = list(dict.fromkeys([*columns, self._arrival]))
        feed = DailyFeed(
            self._backlog.decoded(decode, staged_columns), self._folder, self._arrival
        )
        feed.stream = feed.stream.select(*columns)
        return feed

    def run(
        self, writer: DataStreamWriter, other_queries: Sequence[StreamingQuery] = ()
    ) -> None:
        spark = self.stream.sparkSession
        pending_dir = f"{self._folder}/waiting"

        def stage_by_day(batch: DataFrame, load_id: str) -> None:
            dated_df = batch.withColumn("day", col(self._arrival).cast("date"))
            datasets.append_load(
                dated_df, pending_dir, load_id, ["day"], few_files=False
            )

        day_writer = foreach_batch(
            self._backlog.stream, stage_by_day, f"{self._folder}/checkpoint"
        )
        leftover_dirs = storage.glob_paths(spark, f"{pending_dir}/day=*")
        self._backlog.drain(day_writer)
        with (
            storage.staging_folder(
                spark, f"{self._folder}/released", uuid.uuid4().hex
            ) as run_dir,
            running(writer.trigger(processingTime="0 seconds")) as query,
        ):
            _await_available_data(query, other_queries)
            for index, day_dir in enumerate(
                storage.glob_paths(spark, f"{pending_dir}/day=*")
            ):
                # Partitions staged by an interrupted run go next to run_dir and survive cleanup.
                separator = "-" if day_dir in leftover_dirs else "/"
                storage.move(spark, day_dir, f"{run_dir}{separator}{index}")
                _await_available_data(query, other_queries)


def read_dataset_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str = MESSAGE_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read a Parquet dataset as a stream, including both existing and newly added files."""
    parent, _, name = path.rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    source = f"{parent}/{{{name}}}" if storage.is_file(spark, path) else path
    return spark.readStream.schema(schema).options(**options).parquet(source)


def read_recursive_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read all Parquet files under ``path`` as a stream, searching subfolders recursively."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def get_kafka_options(servers: str, topic: str) -> dict[str, str]:
    """Return Kafka options that start at the earliest offsets and tolerate expired messages."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **get_kafka_options(servers, topic) | options
    )
    return kafka_records_to_messages(reader.load())


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the stored message schema."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        col("key").cast("string").alias("message_key"),
        "value",
        clock.to_utc_ntz(col("timestamp")).alias("broker_time"),
    )


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch and a load id stable across retries.

    The load id includes the query id, so a job with a new checkpoint cannot overwrite older loads.
    An error in ``handler`` fails the query, and the batch is retried on restart.
    """
    sc = stream.sparkSession.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def append_to_parquet(
    feed: Feed, rows: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Write ``rows``, built on the feed, to Spark's exactly-once file sink and read them back."""
    storage.make_folder(rows.sparkSession, output)
    feed.run(
        rows.writeStream.format("parquet").options(
            path=output, checkpointLocation=checkpoint
        )
    )
    return datasets.read_dataset(rows.sparkSession, output, rows.schema)


@contextmanager
def running(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start a query and stop it when the block exits, including on an error or interrupt."""
    query = writer.start()
    try:
        yield query
    except KeyboardInterrupt:
        log.info("Interrupted; query %s will go on from its checkpoint", query.id)
        raise
    finally:
        query.stop()


def _await_available_data(
    query: StreamingQuery, other_queries: Sequence[StreamingQuery]
) -> None:
    """Block until the query has committed all available data. The wait is safe to interrupt."""
    pool = ThreadPoolExecutor(1)
    try:
        # Wait twice: a source poll that began before the data arrived can end the first wait early.
        for _ in range(2):
            pool.submit(query.processAllAvailable).result()
    finally:
        pool.shutdown(wait=False)
    _raise_if_failed([*other_queries, query])
    if not query.isActive:
        raise RuntimeError(f"Query {query.id} was stopped before the backlog was done")


def _raise_if_failed(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if not query.isActive:
            query.awaitTermination()
