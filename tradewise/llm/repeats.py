"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``WIDTH`` bytes that starts anywhere else too is
removed. Comparing all suffixes of the corpus would take several times its size in
storage, so few are sampled and the answer for the others follows from them:

1. Each window of ``WIDTH`` bytes picks one sampled suffix in it, by content alone,
   so equal windows pick equal suffixes. Neighbouring windows mostly agree, and the
   text they cover together is the suffix's span.
2. Spark sorts the suffix tuples. Where suffixes and spans are equal, all windows of
   the span are repeated.
3. Where suffixes are equal but spans differ, as at the ends of a repeated passage,
   the windows of those spans are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.llm.texts import map_texts, read_table, stored

WIDTH = 200
# Bytes of a sampled suffix that are compared first.
CORE = 100
# Where more different spans than this share a suffix, no single task compares their windows.
TOGETHER = 2000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


class Powers:
    """Powers of the hash multiplier and of its inverse modulo 2**64, as many as asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(2 * n, MULTIPLIER)
            factors[0] = 1
            self.up = np.cumprod(factors)
            factors[1:] = pow(int(MULTIPLIER), -1, 1 << 64)
            self.down = np.cumprod(factors)
        return self.up[:n], self.down[:n]


def sampled(data: bytes, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled suffixes of a text: first and last window that picks each, and its core's hash.

    A window picks the suffix whose core has the smallest hash (ties: the first).
    """
    n = len(data)
    up, down = powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, dtype=np.uint8) + np.uint64(1)) * up, out=sums[1:])
    cores = (sums[CORE:] - sums[:-CORE]) * down[:n - CORE + 1]
    cores ^= cores >> np.uint64(32)
    cores *= MULTIPLIER
    least = cores & ~LOW | np.arange(len(cores), dtype=np.uint64)
    reach, choices = 1, WIDTH - CORE + 1
    while 2 * reach <= choices:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    windows = n - WIDTH + 1
    least = np.minimum(least[:windows], least[choices - reach:choices - reach + windows])
    picked = (least & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    return first, np.append(first[1:], windows) - 1, cores[picked[first]]


def suffix_tuples(rows: DataFrame) -> DataFrame:
    """(row, first, last, core, span) for each sampled suffix; the last two are hashes."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                if len(data) < WIDTH:
                    continue
                first, last, core = sampled(data, powers)
                span = [xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + WIDTH).tolist())]
                found.append((np.full(len(first), row), first, last, core.view(np.int64),
                              np.array(span, dtype=np.uint64).view(np.int64)))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)],
                                                 ["row", "first", "last", "core", "span"])

    return rows.select("row", "text").mapInArrow(
        sample, "row long, first int, last int, core long, span long")


def sampled_cores(rows: DataFrame) -> DataFrame:
    """(core, n) of the sampled suffixes, added up per batch of texts."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            texts = ((text.as_py() or "").encode() for text in batch.column(0))
            cores = [sampled(data, powers)[2] for data in texts if len(data) >= WIDTH]
            if cores:
                core, n = np.unique(np.concatenate(cores), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(n)], ["core", "n"])

    return rows.select("text").mapInArrow(sample, "core long, n long")


def window_hashes(text: str, spans: list[dict]) -> list[dict]:
    """A hash for each window of the given spans of a text."""
    data = (text or "").encode()
    return [{"core": s["core"], "first": i, "hash": xxhash.xxh64_intdigest(data[i:i + WIDTH]) - (1 << 63)}
            for s in spans for i in range(s["first"], s["last"] + 1)]


def split_windows(rows: DataFrame, unclear: DataFrame) -> DataFrame:
    """(row, core, first, hash) for each single window of unclear spans."""
    listed = unclear.groupBy("row").agg(F.collect_list(F.struct("first", "last", "core")).alias("spans"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, spans in zip(*batch.columns[:3]):
                found = window_hashes(text.as_py(), spans.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(found), pa.int64()),
                     *(pa.array([f[c] for f in found], t) for c, t in
                       (("core", pa.int64()), ("first", pa.int32()), ("hash", pa.int64())))],
                    ["row", "core", "first", "hash"])

    # All columns of the texts stay, so that this join and the last one share a shuffle.
    return rows.join(listed, "row").select("row", "text", "spans", "doc_id").mapInArrow(
        split, "row long, core long, first int, hash long")


def equal_windows(windows: DataFrame) -> DataFrame:
    """(row, first) of the windows whose hash occurs more than once under their core."""
    return windows.withColumn("copies", F.count("*").over(Window.partitionBy("core", "hash"))).where(
        "copies > 1").select("row", "first")


def equal_common_windows(windows: DataFrame) -> DataFrame:
    """The same for hashes that may occur in a large share of all texts.

    The texts are dealt out to parts. Each part compares its own windows; then one window
    of each hash stands for its part where the parts are compared.
    """
    parts = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alike = Window.partitionBy("core", "hash", "part")
    # The order is fixed, so that both uses below agree on which window stands for the others.
    compared = (windows.withColumn("part", F.pmod("row", F.lit(parts)))
                .withColumn("place", F.row_number().over(alike.orderBy("row", "first")))
                .withColumn("copies", F.count("*").over(alike)))
    one_each = compared.where("place = 1").withColumn(
        "copies", F.sum("copies").over(Window.partitionBy("core", "hash")))
    return compared.where("place > 1").unionByName(one_each.where("copies > 1")).select("row", "first")


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(row, first, last): runs of windows that also start somewhere else."""
    # Copies add up before they move. The stored counts let the join split a frequent core.
    cores = stored(sampled_cores(rows).groupBy("core").agg(F.sum("n").alias("n")).where("n > 1")
                   .select("core"), "repeated-cores")
    tuples = stored(suffix_tuples(rows).join(cores, "core"), "repeated-suffixes")
    spans = stored(tuples.groupBy("core", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("one")), "suffix-spans")
    # Only a span without copies is in question. It is compared with one copy of each other span.
    several = (spans.groupBy("core").agg(F.count("*").alias("n"), F.min("copies").alias("fewest"))
               .where("n > 1 and fewest = 1"))

    def windows(which: Column) -> DataFrame:
        return split_windows(rows, spans.join(several.where(which), "core", "left_semi").select("core", "one.*"))

    single = equal_windows(windows(F.col("n") <= TOGETHER)).unionByName(
        equal_common_windows(windows(F.col("n") > TOGETHER)))
    whole = tuples.join(spans.where("copies > 1"), ["core", "span"], "left_semi")
    return whole.select("row", "first", "last").unionByName(
        single.withColumn("last", F.col("first")))


def removed_runs(length: int, windows: list[dict]) -> list[tuple[int, int]]:
    """The maximal runs of bytes that repeated windows cover, as (start, end)."""
    runs: list[list[int]] = []
    for first, last in sorted((w["first"], w["last"]) for w in windows):
        end = min(length, last + WIDTH)
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    return [(a, b) for a, b in runs]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    ``docs`` has doc_id and text. Null texts count as empty and keep nothing. Rows
    that repeat a long text lose all of it, each of them.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = repeated_windows(rows).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("windows"))
    joined = rows.join(found, "row", "left").select("doc_id", F.struct("text", "windows").alias("text"))

    def cut(value: dict) -> tuple:
        data = (value["text"] or "").encode()
        runs = removed_runs(len(data), value["windows"] or [])
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return kept, len(data), len(data) - len(kept), len(runs)

    return map_texts(joined, lambda: cut, "kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated 200-byte strings from all documents; what is left comes as a digest."""
    found = without_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
