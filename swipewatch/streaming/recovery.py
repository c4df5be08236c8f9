"""A drill that shows, on real messages and real storage, that landing survives a crash."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from swipewatch.operators.arrivals import to_local_payments
from swipewatch.sources import datasets, storage
from swipewatch.streaming.feeds import Feed, foreach_batch, read_dataset_stream

log = logging.getLogger(__name__)


class DrillCrash(RuntimeError):
    """The failure that the drill provokes between writing a batch and recording it as done."""


def run_recovery_drill(raw: DataFrame, folder: str) -> DataFrame:
    """Land ``raw`` below ``folder`` in four starts that share a checkpoint; return the landed rows.

    The first start sees the messages before the latest arrival day and stops. The second sees all
    and crashes after writing. The third redoes that batch, and the fourth finds nothing to do.
    Every message should come back once, marked ``after_restart`` unless the first start landed it.
    """
    spark = raw.sparkSession
    inbox = f"{folder}/inbox"
    output = f"{folder}/landed"
    day = col("broker_time").cast("date")
    latest_day = lit(raw.agg(F.max(day)).first()[0]).cast("date")
    for path in (inbox, output):
        storage.make_folder(spark, path)
    feed = Feed(read_dataset_stream(spark, inbox))
    payments = to_local_payments(feed.stream).select(
        "message_id", "transaction_id", "user_id", "amount", "event_date"
    )

    def start(after_restart: bool, crash: bool = False) -> DataFrame:
        def land(batch: DataFrame, load_id: str) -> None:
            datasets.append_load(batch, output, load_id, ["event_date"])
            if crash:
                raise DrillCrash(f"Load {load_id} is written but not recorded")

        marked = payments.withColumn("after_restart", lit(after_restart))
        feed.run(foreach_batch(marked, land, f"{folder}/checkpoint"))
        return datasets.read_dataset(spark, output, marked.schema)

    raw.filter(day < latest_day).write.mode("append").parquet(inbox)
    start(after_restart=False)
    raw.filter(day == latest_day).write.mode("append").parquet(inbox)
    try:
        start(after_restart=True, crash=True)
    except StreamingQueryException as failure:
        if DrillCrash.__name__ not in str(failure):
            raise
        log.info("The provoked crash reached the caller")
    else:
        raise RuntimeError("The provoked crash was swallowed")
    start(after_restart=True)
    return start(after_restart=True)
