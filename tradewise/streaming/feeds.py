"""Structured Streaming over the order and order-line feeds.

A feed is read as a file stream (new Parquet files in a folder are new
arrivals).  Each micro-batch is reduced to its latest version per key and
upserted into the feed's state folder as the batch's change set, written to
``changes/batch_id=<n>`` with ``overwrite``.  The stream's checkpoint records
which files each batch covered, so after a stop the restarted query replays
an unfinished batch with the same files and the same batch id: the replay
overwrites that batch's change set instead of adding a second copy, and no
batch is lost or applied twice.

The current table is the latest version per key over the change sets (merge
on read), which is the same function the batch merge computes, so a late row
only wins when its ``received_at`` is later; nothing is dropped by a
watermark.  Every ``compact_every`` batches the stream also folds the state
into a base table, ``base/batch_id=<n>``: the current table as of batch n.  A
read then takes the newest complete base and only the change sets after it,
so its cost follows the size of the state, not the length of the history.
A base is written from the previous base and the change sets up to its own
batch, so a replayed batch rewrites the same base.

Bases are partitioned by ``_bucket``, a hash of ``order_id`` into
``STATE_BUCKETS`` buckets, and written after a rebalance on it, so each
bucket holds a few files of similar size.  A reader that only needs some
orders (a batch looking up the orders it touches) names them in
``order_ids``: it reads only the buckets those orders hash to, and semi-joins
the rows to them before merging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise import schemas
from tradewise.operators.current import LINE_KEYS, ORDER_KEYS, latest_per_key
from tradewise.sources.sinks import write_table

FEED_KEYS = {"order_headers": ORDER_KEYS, "order_details": LINE_KEYS}
# Number of order_id hash buckets a state base is partitioned into.  It is
# part of the state's layout: keep it for the life of a state folder.
STATE_BUCKETS = 64


def order_bucket(col: str = "order_id"):
    """The state bucket of an order id (xxhash64, non-negative modulus)."""
    return F.pmod(F.xxhash64(col), F.lit(STATE_BUCKETS)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def feed_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of ``table`` rows arriving as files under ``source``.

    ``source`` is normally a folder that receives new files; a single file is
    streamed as its folder filtered to that file name.  Files count as new by name,
    whatever their date: copy tools may keep dates that lie far back.
    """
    reader = spark.readStream.schema(schemas.schema_of(table)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_changes(batch: DataFrame, state_dir: str, table: str, batch_id: int) -> None:
    """Upsert one micro-batch: its latest row per key, stored under its batch id."""
    changes = latest_per_key(batch, FEED_KEYS[table])
    write_table(changes, f"{state_dir}/{table}/changes/batch_id={batch_id}")


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the tables under a folder whose write finished (``_SUCCESS`` present), ascending."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = schemas.schema_of(table).add("batch_id", "long")
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _buckets_of(order_ids: DataFrame) -> list[int]:
    """The distinct state buckets of some order ids (at most ``STATE_BUCKETS`` values)."""
    return sorted(r[0] for r in order_ids.select(order_bucket().alias("b"))
                  .where(F.col("b").isNotNull()).distinct().collect())


def current_state(spark: SparkSession, state_dir: str, table: str,
                  as_of: int | None = None, bases_before: int | None = None,
                  order_ids: DataFrame | None = None) -> DataFrame:
    """The current table of a feed: latest row per key over base and change sets.

    ``as_of`` limits the state to batches up to that id (the default is all);
    ``bases_before`` lets only bases of earlier batches serve as the start;
    ``order_ids`` (a frame with an ``order_id`` column) limits it to those orders.
    """
    bases = [b for b in finished_batches(spark, f"{state_dir}/{table}/base")
             if (as_of is None or b <= as_of) and (bases_before is None or b < bases_before)]
    cols = schemas.column_names(table)
    changes = _rows(spark, f"{state_dir}/{table}/changes", table)
    if as_of is not None:
        changes = changes.filter(F.col("batch_id") <= as_of)
    if bases:
        base = bases[-1]
        changes = changes.filter(F.col("batch_id") > base)
        base_rows = spark.read.schema(schemas.schema_of(table).add("_bucket", "integer")).parquet(
            f"{state_dir}/{table}/base/batch_id={base}")
        if order_ids is not None:
            buckets = _buckets_of(order_ids)
            if len(buckets) < STATE_BUCKETS:
                base_rows = base_rows.filter(F.col("_bucket").isin(buckets))
        rows = base_rows.select(*cols).unionByName(changes.select(*cols))
    else:
        rows = changes.select(*cols)
    if order_ids is not None:
        rows = rows.join(order_ids.select("order_id"), "order_id", "left_semi").select(*cols)
    return latest_per_key(rows, FEED_KEYS[table])


def compact_state(spark: SparkSession, state_dir: str, table: str, batch_id: int) -> None:
    """Write the base table of ``batch_id``: the current state as of that batch.

    It is built from an earlier base, never from the one being rewritten.
    """
    state = current_state(spark, state_dir, table, as_of=batch_id, bases_before=batch_id)
    write_table(state.withColumn("_bucket", order_bucket()).hint("rebalance", "_bucket"),
                f"{state_dir}/{table}/base/batch_id={batch_id}", partition_by=["_bucket"])


def _due(batch_id: int, compact_every: int | None) -> bool:
    return bool(compact_every) and (batch_id + 1) % compact_every == 0


def run_feed(spark: SparkSession, source: str, table: str, state_dir: str, checkpoint: str,
             max_files_per_trigger: int | None = None,
             after_batch: Callable[[int], None] | None = None,
             trigger: dict | None = None, compact_every: int | None = 20):
    """Start the upsert stream of one feed; returns the StreamingQuery.

    The default trigger processes everything available, in batches of at most
    ``max_files_per_trigger`` files, and stops.  Every ``compact_every``
    batches (never when it is None or 0) the state is folded into a base
    table.  ``after_batch(batch_id)`` runs after each batch's change set is
    written.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, state_dir, table, batch_id)
        if _due(batch_id, compact_every):
            compact_state(spark, state_dir, table, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    stream = feed_stream(spark, source, table, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint)
              .queryName(f"upsert_{table}_{abs(hash(state_dir)) % 10**8}"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def both_feeds(spark: SparkSession, lines_source: str, orders_source: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream, each row tagged with its feed in ``_feed``.

    Columns a feed lacks are null, so one batch carries lines and orders
    together under one checkpoint and one batch id.
    """
    lines = feed_stream(spark, lines_source, "order_details", max_files_per_trigger)
    orders = feed_stream(spark, orders_source, "order_headers", max_files_per_trigger)
    return (lines.withColumn("_feed", F.lit("order_details"))
            .unionByName(orders.withColumn("_feed", F.lit("order_headers")),
                         allowMissingColumns=True))


def run_both_feeds(spark: SparkSession, lines_source: str, orders_source: str,
                   state_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   after_batch: Callable[[int], None] | None = None,
                   trigger: dict | None = None, compact_every: int | None = 20):
    """Start the upsert stream of both feeds as one query; returns the StreamingQuery."""
    both = both_feeds(spark, lines_source, orders_source, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        for table in ("order_details", "order_headers"):
            part = batch.filter(F.col("_feed") == table).select(*schemas.column_names(table))
            write_changes(part, state_dir, table, batch_id)
            if _due(batch_id, compact_every):
                compact_state(spark, state_dir, table, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    writer = (both.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint)
              .queryName(f"upsert_feeds_{abs(hash(state_dir)) % 10**8}"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
