"""Near-duplicates by SimHash: a self-join of the binary trie of fingerprints.

Two fingerprints are linked when they differ in few bits. The join walks pairs of
trie nodes from the root, adds up the bits in which their prefixes differ, and
drops a pair once that exceeds the budget. The top of the trie is walked in
Spark, which spreads the remaining node pairs over the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.components import components
from tradewise.llm.texts import map_texts, read_table, stored

BITS = 64
SEED = 42
LEAST_DEPTH = 6
NODE_SIZE = 1 << 20
BLOCK = 1 << 16
FEW_PAIRS = 16


def fingerprint(text: str, size: int = 3) -> int:
    """The signed 64-bit SimHash over all shingles of ``size`` words, repeats included.

    A-Z are lower-cased. A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size \
        else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def near_pairs(prints: np.ndarray, budget: int, depth: int = 0,
               split: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs (i < j) of sorted uint64 fingerprints within ``budget`` bits.

    A trie node is a range of the array. The walk starts with the whole array
    against itself or, given ``split``, with the two nodes of that depth which
    meet there. Node pairs wait on a stack in blocks, so memory does not grow with
    the number of pairs.
    """
    n = len(prints)
    start = [0, n, 0, n, 0]
    if split is not None:
        if not 0 < split < n:
            return
        apart = int(prints[0] ^ prints[-1]) >> (BITS - depth)
        start = [0, split, split, n, apart.bit_count()]
    stack = [(depth, np.array(start, dtype=np.int64).reshape(5, 1))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > BLOCK:
            stack += [(depth, nodes[:, i:i + BLOCK]) for i in range(0, nodes.shape[1], BLOCK)]
            continue
        a, a_end, b, b_end, spent = nodes
        area = (a_end - a) * (b_end - b)
        few = (area <= FEW_PAIRS) | (depth == BITS)
        if few.any():
            each, wide = area[few], (b_end - b)[few]
            cell = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            i = np.repeat(a[few], each) + cell // np.repeat(wide, each)
            j = np.repeat(b[few], each) + cell % np.repeat(wide, each)
            near = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= budget)
            yield i[near], j[near]
        a, a_end, b, b_end, spent = nodes[:, ~few]
        if not len(a):
            continue
        bit = np.uint64(1 << (BITS - 1 - depth))
        prefix = ~np.uint64((1 << (BITS - depth)) - 1)
        a_mid = np.searchsorted(prints, prints[a] & prefix | bit)
        b_mid = np.searchsorted(prints, prints[b] & prefix | bit)
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, spent]), np.stack([a_mid, a_end, b_mid, b_end, spent]),
            np.stack([a, a_mid, b_mid, b_end, spent + 1]),
            np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, a != b],
        ], axis=1)
        stack.append((depth + 1, children[:, (children[0] < children[1]) & (children[2] < children[3])
                                          & (children[4] <= budget)]))


def spanning_links(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Fewer than ``size`` of the pairs that connect all that the pairs connect."""
    root = list(range(size))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for some, others in pairs:
        for i, j in zip(some.tolist(), others.tolist()):
            x, y = top(i), top(j)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, j))
    return links


def masks(bits: int, budget: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``budget`` ones."""
    return [sum(1 << b for b in ones) for k in range(budget + 1) for ones in combinations(range(bits), k)]


def node_pairs(prints: DataFrame, budget: int) -> DataFrame:
    """(fingerprint, depth, a, b): every print in all pairs that its trie node forms within the budget.

    The first ``depth`` bits name a node; it is paired with itself too. Prints can share
    their first bits, so pairs of more than ``NODE_SIZE`` prints are split by further bits,
    with the budget that is left, until none is larger.
    """
    depth = max(LEAST_DEPTH, math.ceil(math.log2(max(prints.count(), 1) / NODE_SIZE)))
    open_ = prints.withColumn("mask", F.explode(F.array(*(F.lit(m).cast("long") for m in masks(depth, budget)))))
    done = None
    while True:
        node = F.shiftrightunsigned("fingerprint", BITS - depth)
        other = node.bitwiseXOR(F.col("mask"))
        paired = open_.select("fingerprint", "mask", F.lit(depth).alias("depth"), node.alias("node"),
                              F.least(node, other).alias("a"), F.greatest(node, other).alias("b"))
        # A pair with prints in one of two nodes only has no links and is dropped.
        large = stored(paired.groupBy("a", "b").agg(F.count("*").alias("n"), (
            (F.col("a") == F.col("b")) | (F.min("node") < F.max("node"))).alias("linked")).where(F.col("n") > NODE_SIZE)
                       .select("a", "b", "linked"), "large-nodes")
        if depth == BITS - 1 or large.isEmpty():
            return (paired if done is None else done.unionByName(paired)).drop("mask", "node")
        small = paired.join(large, ["a", "b"], "left_anti")
        done = small if done is None else done.unionByName(small)
        step = min(LEAST_DEPTH, BITS - 1 - depth)
        further = F.explode(F.array(*(F.lit(m).cast("long") for m in masks(step, budget))))
        split = (paired.join(large.where("linked"), ["a", "b"], "left_semi").select("fingerprint", "mask", further.alias("further"))
                 .where(F.bit_count("mask") + F.bit_count("further") <= budget)
                 .select("fingerprint", F.shiftleft("mask", step).bitwiseOR(F.col("further")).alias("mask")))
        open_ = stored(split, "split-nodes")
        depth += step


def linked_prints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (u, v), u > v, that join all distinct ``fingerprint`` values within ``budget`` bits."""
    def join(group: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        depth, a, b = (int(group[c].iloc[0]) for c in ("depth", "a", "b"))
        split = None if a == b else int(np.searchsorted(own, np.uint64(b << (BITS - depth))))
        pairs = near_pairs(own, budget, depth, split)
        links = np.array(spanning_links(len(own), pairs), dtype=np.int64).reshape(-1, 2)
        ends = own[links].view(np.int64)
        return pd.DataFrame({"u": ends.max(axis=1), "v": ends.min(axis=1)})

    return node_pairs(prints, budget).groupBy("depth", "a", "b").applyInPandas(join, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 3, budget: int = 2) -> DataFrame:
    """Per row: ``fingerprint`` (signed long) and ``component_id``, the smallest id reachable.

    Rows with one fingerprint are one node of the link graph, so thousands of
    copies cost no pairs. Null, empty and blank texts share fingerprint 0.
    """
    prints = stored(map_texts(docs.select(id_col, text_col),
                              lambda: lambda text: (fingerprint(text, size),),
                              "fingerprint long", text_col), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash")
    roots = components(linked_prints(nodes.select("fingerprint"), budget)).select(
        F.col("u").alias("fingerprint"), F.col("v").alias("root"))
    rooted = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, two differing bits."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
                        .alias("fingerprint"), "component_id")
