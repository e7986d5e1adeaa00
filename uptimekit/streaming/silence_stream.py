"""Alerts for machines that have gone silent, kept while events arrive.

Every micro-batch stores when each of its machines was last heard, and the
silences that its arrivals ended. Whoever is silent now follows from the last
arrivals, so an alert is open as soon as any later event shows that the time is
up. A batch that runs again after a stop replaces what it wrote and looks only
at earlier batches, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from uptimekit.streaming.changelog import BATCH_COLUMN, batch_writer, latest_rows, read_changes

SILENT_DAYS = 30
HEARD_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("last_heard", T.TimestampType())])
SILENCE_SCHEMA = T.StructType([*HEARD_SCHEMA.fields, T.StructField("heard_again", T.TimestampType())])


def _longer_than(days: int, start: str, end: str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > days * 86_400 * 1_000_000


def ended_silences(arrivals: DataFrame, heard_before: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Silences of more than ``days`` days that the arrivals ended: ``node_id, last_heard, heard_again``.

    No such silence fits into one day, so a machine's first and last arrival of
    each day are enough.
    """
    per_day = (
        arrivals.where("node_id is not null")
        .groupBy("node_id", F.floor(F.unix_seconds("received_at") / 86_400).alias("day"))
        .agg(F.min("received_at").alias("heard_again"), F.max("received_at").alias("last"))
    )
    earlier = heard_before.where("node_id is not null").select("node_id", F.col("last_heard").alias("heard_again"), F.col("last_heard").alias("last"))
    in_order = Window.partitionBy("node_id").orderBy("heard_again")
    return (
        per_day.drop("day")
        .unionByName(earlier)
        .select("node_id", F.lag("last").over(in_order).alias("last_heard"), "heard_again")
        .where(_longer_than(days, "last_heard", "heard_again"))
    )


def start_silence_alerts(
    events: DataFrame, table_path: str, checkpoint_path: str, days: int = SILENT_DAYS, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping alerts below ``table_path``. Events must arrive in the order of ``received_at``.

    Without ``processing_time`` it takes what is there and stops.
    """
    root = table_path.rstrip("/")
    write_heard, write_silences = batch_writer(f"{root}/heard"), batch_writer(f"{root}/silences")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changes(batch.sparkSession, f"{root}/heard", HEARD_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
        write_silences(ended_silences(batch, latest_rows(earlier, "node_id"), days), batch_id)
        # The row without a machine has the last arrival of all, from which open silences are told.
        heard = batch.groupBy("node_id").agg(F.max("received_at").alias("last_heard"))
        latest = batch.agg(F.max("received_at").alias("last_heard")).select(F.lit(None).cast("long").alias("node_id"), "last_heard")
        write_heard(heard.where("node_id is not null").unionByName(latest.where("last_heard is not null")), batch_id)

    writer = events.select("node_id", "received_at").writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def silences(spark: SparkSession, table_path: str, days: int = SILENT_DAYS) -> DataFrame:
    """Every silence so far: ``node_id, last_heard, heard_again``, the latter null while it lasts."""
    root = table_path.rstrip("/")
    ended = read_changes(spark, f"{root}/silences", SILENCE_SCHEMA).drop(BATCH_COLUMN)
    heard = latest_rows(read_changes(spark, f"{root}/heard", HEARD_SCHEMA), "node_id")
    latest = heard.where("node_id is null").select(F.col("last_heard").alias("latest"))
    still = heard.where("node_id is not null").join(F.broadcast(latest)).where(_longer_than(days, "last_heard", "latest"))  # one row
    return ended.unionByName(still.select("node_id", "last_heard", F.lit(None).cast("timestamp").alias("heard_again")))
