"""Alerts for orders whose due date passes without shipment.

When a row of an order arrives, it is already known when the order will become overdue if
nothing else happens. So each batch writes down that time for the orders it touches, and the
alert is raised once the feed's clock, the latest ``received_at`` seen, has reached it. No
further row of the order is needed for that.

Rows may arrive in any order, so an order's state is the set of all its versions. Spark keeps
it in the stream's state store. There is no watermark: however late a row is, it takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import table_path
from tradewise.streaming.feeds import feed_stream

SCHEDULE = "order_id long, overdue_from timestamp_ntz, resolved_at timestamp_ntz, last_seen timestamp_ntz, batch_id long"


def due_passed(version: Column) -> Column:
    """The moment from which an order with these values is overdue; null if it never is."""
    return F.when(version["shipped_date"].isNull(), F.date_add(version["required_date"], 1).cast("timestamp_ntz"))


def schedule(versions: DataFrame) -> DataFrame:
    """From all ``versions`` of each order: when it becomes overdue, and when it no longer is."""
    def start(version: Column, i: Column) -> Column:
        """When the order becomes overdue while it has this version's values."""
        following = F.get("versions", i + 1)["received_at"]
        begins = F.when(due_passed(version).isNotNull(), F.greatest(version["received_at"], due_passed(version)))
        return F.when(following.isNull() | (begins < following), begins)

    def settles(version: Column) -> Column:
        overdue = F.coalesce(due_passed(version) <= version["received_at"], F.lit(False))
        return (version["received_at"] > F.col("overdue_from")) & ~overdue

    return (versions.withColumn("versions", F.sort_array("versions"))
            .withColumn("overdue_from", F.array_min(F.transform("versions", start)))
            .select("order_id", "overdue_from",
                    F.array_min(F.filter("versions", settles)["received_at"]).alias("resolved_at"),
                    F.element_at("versions", -1)["received_at"].alias("last_seen")))


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far: those whose time the feed's clock has reached."""
    planned = spark.read.schema(SCHEDULE).parquet(f"{state_dir}/schedule")
    clock = planned.agg(F.max("last_seen").alias("now")).scalar()
    latest = planned.groupBy("order_id").agg(
        F.max_by(F.struct("overdue_from", "resolved_at"), "batch_id").alias("alert"))
    return latest.select("order_id", "alert.*").where(F.col("overdue_from") <= clock)


def stream_overdue_orders(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the order feed and return one row per order that was ever overdue.

    Pass the same ``state_dir`` and ``checkpoint`` again to resume a stopped job. A batch that
    is replayed after a stop overwrites its own part of the schedule.
    """
    root = work_dir(spark, "stream_overdue_orders")
    state_dir, checkpoint = state_dir or f"{root}/state", checkpoint or f"{root}/checkpoint"
    feed = feed_stream(spark, table_path(base_dir, "order_headers"), "order_headers", max_files_per_trigger)
    versions = feed.groupBy("order_id").agg(
        F.collect_set(F.struct("received_at", "required_date", "shipped_date")).alias("versions"))

    def plan(batch: DataFrame, batch_id: int) -> None:
        write_table(schedule(batch), f"{state_dir}/schedule/batch_id={batch_id}")

    (versions.writeStream.outputMode("update").foreachBatch(plan).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return raised_alerts(spark, state_dir)


STREAM_OVERDUE_ORDERS_SQL = """
WITH v AS (
    SELECT order_id, received_at, lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS next,
           CASE WHEN shipped_date IS NULL THEN CAST(required_date + 1 AS TIMESTAMP) END AS due
    FROM (SELECT DISTINCT order_id, received_at, required_date, shipped_date FROM order_headers)
), f AS (
    SELECT order_id, min(greatest(received_at, due)) AS overdue_from FROM v
    WHERE due IS NOT NULL AND (next IS NULL OR greatest(received_at, due) < next) GROUP BY order_id
)
SELECT order_id, overdue_from, min(received_at) FILTER (
           received_at > overdue_from AND (due IS NULL OR due > received_at)) AS resolved_at
FROM f JOIN v USING (order_id) WHERE overdue_from <= (SELECT max(received_at) FROM order_headers)
GROUP BY order_id, overdue_from"""
