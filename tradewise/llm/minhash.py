"""Near-duplicates by circulant MinHash, banding and exact comparison.

Two permutations give all coordinates of a signature. The first one scatters the
shingles over a circle of 2**32 places. The second one, shifted along the circle by
one place more for each coordinate, ranks them, and the coordinate is the lowest rank.

Texts whose signatures agree in a whole band share a bucket. Inside a bucket the full
shingle sets are compared, so every link is exact. Large buckets are cut into slices
that are compared pair by pair in separate tasks; slices that earlier links have joined
already are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.components import components
from tradewise.llm.texts import map_texts, read_table, stored

BAND_WIDTH = 6
# Chance that two texts just similar enough share no band.
MISSED = 1e-6
# Most members of a bucket in one slice; a task compares two slices.
SLICE = 512
# Longest list of texts that is sent to all tasks (16 bytes each); for a longer one, all texts are shuffled.
LISTED = 1 << 22
# Shingles compared at a time, and ranks computed at a time.
COLUMNS = 4096
RANKS = 1 << 15
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes. A-Z are lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed + hashes[i:i + len(mixed)]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def ranked(places: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of the 32-bit numbers. Works in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(16)
    return places


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash coordinates of a non-empty shingle set."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(n, dtype=np.uint32)[:, None]
    lowest = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(places), RANKS):
        part = places[first:first + RANKS]
        step = max(1, RANKS // len(part))
        for k in range(0, n, step):
            ranks = ranked(part + shifts[k:k + step]).min(axis=1)
            np.minimum(lowest[k:k + step], ranks, out=lowest[k:k + step])
    return lowest


def band_count(share: int) -> int:
    """Bands needed so that pairs with ``share`` percent in common meet, but for ``MISSED`` of them."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(0.999, share / 100) ** BAND_WIDTH))


def links(sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
    """Links (i, j), i > j, that connect all sets connected by pairs of ``share`` percent or more.

    Intersections are counted for all pairs at once, as products of the matrix that
    marks which set holds which shingle.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.int64)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        marks = np.zeros((n, min(COLUMNS, int(column[b - 1]) - first + 1)), dtype=np.float32)
        marks[owner[a:b], column[a:b] - first] = 1
        common += (marks @ marks.T).astype(np.int64)
    near = 100 * common >= share * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    root, before = np.arange(n), None
    while not np.array_equal(root, before):
        before, root = root, np.where(near, root, n).min(axis=1)
    return [(i, j) for i, j in enumerate(root.tolist()) if i != j]


def slice_count(n: Column) -> Column:
    return F.ceil(n / F.lit(SLICE)).cast("int")


def slice_of(slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), slices).cast("int")


def compared(members: DataFrame, sets: DataFrame, cells: list[str], share: int) -> DataFrame:
    """Links (u, v), u > v, among the members that share all columns of ``cells``."""
    def compare(cell: pa.Table) -> pa.Table:
        node, shingles = cell["node"].to_numpy(), cell["shingles"].combine_chunks()
        ends = shingles.offsets.to_numpy()
        found = links(np.split(shingles.values.to_numpy(), ends[1:-1]), share)
        pairs = node[np.array(found, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"u": pairs.max(axis=1), "v": pairs.min(axis=1)})

    return (members.select("node", *cells).join(sets, "node")
            .groupBy(*cells).applyInArrow(compare, "u long, v long"))


def first_links(members: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Compare each slice of a bucket with itself and with the bucket's first slice."""
    slices = slice_count(F.col("n"))
    own = slice_of(slices)
    cell = F.explode(F.when(own == 0, F.sequence(F.lit(0), slices - 1)).otherwise(F.array(own)))
    return compared(members.withColumn("cell", cell), sets, ["bucket", "cell"], share)


def other_links(members: DataFrame, sets: DataFrame, found: DataFrame, share: int) -> DataFrame:
    """Compare what first_links left out in buckets of three slices or more.

    Most members of such a bucket are connected by now. Only those outside its largest
    component are compared with all others, slice by slice.
    """
    roots = components(found).select(F.col("u").alias("node"), F.col("v").alias("root"))
    placed = stored(members.where(slice_count(F.col("n")) > 2).join(roots, "node", "left")
                    .select("bucket", "n", "node", F.coalesce("root", "node").alias("root")), "large-buckets")
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    largest = parts.groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("largest"),
                                          (F.sum("size") - F.max("size")).alias("outside")).where("outside > 0")
    live = placed.join(largest, "bucket")
    inner, outer = slice_count(F.col("n")), slice_count(F.col("outside"))
    outside = live.where("root != largest").select(
        "bucket", "node", slice_of(outer).alias("row"), F.explode(F.sequence(F.lit(0), inner - 1)).alias("col"))
    all_others = live.select(
        "bucket", "node", F.explode(F.sequence(F.lit(0), outer - 1)).alias("row"), slice_of(inner).alias("col"))
    return compared(outside.unionByName(all_others).distinct(), sets, ["bucket", "row", "col"], share)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, share: int = 80) -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable.

    Texts are linked when ``share`` percent of their distinct shingles are common to
    both. Texts with equal sets, such as repeated rows, are one node of the link graph, so
    thousands of copies cost no pairs. Null, empty and blank texts are linked with
    nothing. Sets count as equal if their 64-bit hashes are.
    """
    bands = band_count(share)

    def measured(text: str) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return 0, None, None
        parts = signature(shingles, bands * BAND_WIDTH).reshape(bands, BAND_WIDTH)
        keys = [xxhash.xxh64_intdigest(part.tobytes(), seed) for seed, part in enumerate(parts)]
        return (len(shingles), xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63),
                [key - (1 << 63) for key in keys])

    copy = F.xxhash64(F.col(text_col))
    rows = stored(map_texts(docs.select(F.col(id_col).alias("id"), copy.alias("copy"), F.col(text_col).alias("text")),
                            lambda: measured, "n_shingles long, node long, bands array<long>"), "minhash")
    filled = rows.where("node is not null")
    nodes = stored(filled.groupBy("node").agg(F.min("id").alias("first_id"), F.min("copy").alias("copy"),
                                              F.first("bands").alias("bands")), "minhash-nodes")
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    # Similar texts meet in many bands: of buckets with the same members, one is enough.
    buckets = (entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("least"),
                                             F.bit_xor(F.xxhash64("node")).alias("mixed")).where("n > 1")
               .groupBy("n", "least", "mixed").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    members = stored(entries.join(stored(buckets, "buckets"), "bucket"), "bucket-members")

    wanted = stored(members.select("node").distinct().join(nodes, "node").select("node", "copy"), "compared")
    if wanted.count() <= LISTED:
        wanted = F.broadcast(wanted)
    texts = (docs.select(copy.alias("copy"), F.col(text_col).alias("text")).join(wanted, "copy")
             .dropDuplicates(["node"]).select("node", "text"))
    sets = stored(map_texts(texts, lambda: lambda text: (shingle_set(text, size).view(np.int64),),
                            "shingles array<long>"), "shingle-sets")

    found = stored(first_links(members, sets, share), "links")
    if not members.where(slice_count(F.col("n")) > 2).isEmpty():
        found = found.unionByName(other_links(members, sets, found, share))
    roots = components(found).select(F.col("u").alias("node"), F.col("v").alias("root"))
    rooted = nodes.select("node", "first_id").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = filled.join(rooted.join(first, "root").select("node", "component_id"), "node")
    alone = rows.where("node is null").withColumn("component_id", F.col("id"))
    return placed.unionByName(alone, allowMissingColumns=True).select(
        F.col("id").alias(id_col), "n_shingles", "component_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all documents: three-word shingles, 85 percent in common. One of each group is kept."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), size=3, share=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
