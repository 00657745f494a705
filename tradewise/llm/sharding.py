"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Rows are numbered 0..n-1 in an order that depends only on their content. A
Feistel network permutes those numbers, so each row's shard and place in it are
computed from its number alone: no random sort, and the same seed gives the same
layout on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.llm.texts import read_table

ROUNDS = 4
MOST_WALKS = 16
BUCKETS = 4096


def numbered(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without a gap, by hash bucket and then by ``order``.

    Each bucket is sorted on its own; only the bucket sizes (at most ``BUCKETS``
    numbers) meet in one place. Rows equal in every ``order`` column are copies
    for this purpose: they share a bucket and take its numbers in any order.
    """
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    sizes = spread.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (spread.withColumn("_place", place).join(F.broadcast(starts), "_bucket")
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_start"))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of a row number in a keyed permutation of 0..n-1.

    The network permutes pairs (left, right) of a grid of a x b cells, the
    smallest near-square one that holds n. A number sent outside 0..n-1 is sent
    on (cycle walking). Fewer than a cells lie outside, so that is also the
    longest possible walk; with many rows even ``MOST_WALKS`` in a row has a
    chance below n ** -7, and would raise an error, not give a wrong place.
    """
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    b = max(1, -(-n // a))

    def once(x: Column) -> Column:
        left, right = F.floor(x / F.lit(b)).cast("long"), x % F.lit(b)
        for turn in range(ROUNDS):
            key = F.lit(seed * ROUNDS + turn)
            if turn % 2:
                right = F.pmod(right + F.pmod(F.xxhash64(left, key), F.lit(b)), F.lit(b))
            else:
                left = F.pmod(left + F.pmod(F.xxhash64(right, key), F.lit(a)), F.lit(a))
        return left * F.lit(b) + right

    walks = min(a * b - n, MOST_WALKS)
    place = once(number)
    if walks:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(walks)), place,
                            lambda x, _: F.when(x < n, x).otherwise(once(x)))
        place = F.when(place < n, place).otherwise(
            F.raise_error(F.lit("the permutation left the range of row numbers")).cast("long"))
    return place


def sharded(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one row at most. ``order`` names columns that tell rows
    apart, nulls included; an empty table stays empty.
    """
    n = df.count()
    place = permuted(F.col("_number"), n, seed)
    return (numbered(df, order, "_number").withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_number", "_place"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards of equal row counts.

    Only the id, size and checksum of a text move, not the text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharded(sized, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
