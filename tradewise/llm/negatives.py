"""Hard negatives for contrastive training, by Kronecker-packed inner products.

For each component of the vectors, the values of many candidates are made non-negative by
a bias and laid side by side in the fields of one wide integer. An anchor multiplies each
of these integers once by its own component, and the sum holds its inner products with all
the candidates, each in its field.

Anchors and candidates meet block by block, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewise.llm.texts import stored
from tradewise.llm.vectors import as_integers, is_whole, matrix

ANCHORS = 512
CANDIDATES = 2048


class Packed:
    """Candidates packed into one wide integer per component."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the greatest absolute component of any anchor."""
        self.n, width = vectors.shape
        self.bias = int(-vectors.min(initial=0))
        top = width * max(1, largest) * (int(vectors.max(initial=0)) + self.bias + 1)
        self.field = np.dtype("<u4" if 2 * top < 1 << 32 else "<u8")
        if 2 * top >= 1 << 64:
            raise ValueError("the vectors' components are too large for exact inner products")
        fields = (vectors + self.bias).astype(self.field)
        self.wide = [int.from_bytes(column.tobytes(), "little") for column in fields.T]
        # Added to every field, so that none is negative.
        self.lift = top
        self.lifts = int.from_bytes(np.full(self.n, top, dtype=self.field).tobytes(), "little")

    def products(self, anchor: np.ndarray) -> np.ndarray:
        """The inner products of an anchor with all candidates."""
        components = anchor.tolist()
        total = self.lifts + sum(x * wide for x, wide in zip(components, self.wide) if x)
        fields = np.frombuffer(total.to_bytes(self.n * self.field.itemsize, "little"), dtype=self.field)
        return (fields - self.field.type(self.lift)).astype(f"i{self.field.itemsize}").astype(
            np.int64) - self.bias * sum(components)


def paired(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int):
    """Deal both sides out to all pairs of their blocks."""
    rows, cols = -(-n_anchors // ANCHORS), -(-n_candidates // CANDIDATES)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    def own(n: int) -> Column:
        return F.pmod("place", F.lit(max(n, 1))).cast("int")

    left = anchors.withColumn("row", own(rows)).withColumn("col", every(cols))
    # Renamed, for both sides stem from one table.
    right = candidates.toDF(*candidates.columns).withColumn("col", own(cols)).withColumn("row", every(rows))
    return left.groupBy("row", "col").cogroup(right.groupBy("row", "col"))


def leading(found: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest scores, numbered by ``rank``; ties by smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id", "place")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def best_positives(anchors: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """For each anchor the ``n`` best other candidates with its label. Candidates are packed by label."""
    vectors, names = matrix(anchors["vector"]), anchors["label"].to_numpy()
    width = vectors.shape[1]
    candidates = candidates.sort_by("id")
    others, labels = matrix(candidates["vector"], width), candidates["label"].to_numpy()
    ids, places, own = (t.to_numpy() for t in (candidates["id"], candidates["place"], anchors["place"]))
    found = []
    for label in np.intersect1d(names, labels):
        members, wanted = np.flatnonzero(labels == label), np.flatnonzero(names == label)
        packed = Packed(others[members], int(np.abs(vectors[wanted]).max(initial=0)))
        for i in wanted:
            scores = packed.products(vectors[i])
            order = np.argsort(-scores, kind="stable")[:n + 1]
            order = order[places[members[order]] != own[i]][:n]
            found.append((np.full(len(order), own[i]), members[order], scores[order]))
    anchor, chosen, score = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), dtype=np.int64)
    return pa.table({"anchor": anchor, "id": ids[chosen], "place": places[chosen], "score": score})


def best_negatives(pairs: pa.Table, candidates: pa.Table, n: int, low: int, high: int) -> pa.Table:
    """For each positive of each anchor the ``n`` best candidates of other labels in its range of scores."""
    vectors = matrix(pairs["vector"])
    candidates = candidates.sort_by("id")
    others, labels = matrix(candidates["vector"], vectors.shape[1]), candidates["label"].to_numpy()
    ids, places = candidates["id"].to_numpy(), candidates["place"].to_numpy()
    packed = Packed(others, int(np.abs(vectors).max(initial=0)))
    found = []
    for i, anchor in enumerate(pairs.select(["place", "label", "positives"]).to_pylist()):
        scores = packed.products(vectors[i])
        members = np.flatnonzero(labels != anchor["label"])
        members = members[np.argsort(-scores[members], kind="stable")]
        falling = -scores[members]
        for positive in anchor["positives"]:
            most, least = high * positive["score"] // 100, -(-low * positive["score"] // 100)
            first = np.searchsorted(falling, -most)
            chosen = members[first:first + n]
            chosen = chosen[scores[chosen] >= least]
            found.append((np.full(len(chosen), anchor["place"]), np.full(len(chosen), positive["rank"]),
                          chosen, scores[chosen]))
    anchor, positive, chosen, score = map(np.concatenate, zip(*found)) if found else np.zeros((4, 0), dtype=np.int64)
    return pa.table({"anchor": anchor, "positive": positive, "id": ids[chosen], "place": places[chosen],
                     "score": score})


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives: the best rows of other labels, but not too good ones.

    A score is the inner product of two vectors with components floor(256 * x); a shorter
    vector is filled up with zeros. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores. Their negatives have ``low`` to ``high`` percent of the
    positive's score; the ``negatives`` highest are returned, with ``rank`` from 1. Ties go to
    smaller ids. Rows without an id, label or whole vector take no part. Repeated rows are
    rows of their own. ``is_anchor`` is a condition on the columns of ``rows``.
    """
    whole = is_whole(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    vectors = stored(rows.where(whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        as_integers(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.monotonically_increasing_id().alias("place")), "vectors")
    anchors, candidates = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")
    sizes = anchors.count(), candidates.count()

    alike = paired(anchors, candidates, *sizes).applyInArrow(
        lambda a, b: best_positives(a, b, positives), "anchor long, id long, place long, score long")
    best = stored(leading(alike, ["anchor"], positives), "positives")
    listed = best.groupBy(F.col("anchor").alias("place")).agg(
        F.collect_list(F.struct("rank", "score")).alias("positives"))
    unlike = paired(anchors.join(listed, "place"), candidates, *sizes).applyInArrow(
        lambda a, b: best_negatives(a, b, negatives, low, high),
        "anchor long, positive long, id long, place long, score long")
    chosen = leading(unlike, ["anchor", "positive"], negatives)
    return (chosen.select("anchor", F.col("positive"), "rank", F.col("id").alias("negative_id"),
                          F.col("score").alias("negative_score"))
            .join(best.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor", "positive"])
            .join(anchors.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
