"""Near-copies by MinHash against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradewise.llm import minhash

SCHEMA = "doc_id long, text string, node string, copy string, bands string, n_shingles string"


def table(spark, texts: list):
    """Documents with extra columns named like those that the operator makes."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA)


def expected(texts: list, size: int, share: int) -> list[tuple]:
    """Compare every pair of shingle sets and follow the links."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def edited(base: list[str], rnd: random.Random, edits: int) -> str:
    words = list(base)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10 ** 6)}"
    return " ".join(words)


def found(df) -> list[tuple]:
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


@pytest.mark.parametrize("slice_size", [512, 8])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, slice_size):
    """Small slices send the large families through the comparison of separate slices."""
    monkeypatch.setattr(minhash, "SLICE", slice_size)
    rnd = random.Random(1)
    bases = [[f"w{rnd.randrange(5000)}" for _ in range(90)] for _ in range(4)]
    texts = [edited(bases[i % 4], rnd, rnd.randrange(5)) for i in range(140)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one two", texts[0], texts[0].upper(), "É é"]
    result = minhash.near_duplicates(table(spark, texts), size=3, share=85)
    assert found(result) == expected(texts, 3, 85)


def test_empty_tables_and_repeated_ids(spark):
    assert minhash.near_duplicates(table(spark, [])).collect() == []
    rows = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, None)],
                                 "doc_id long, text string")
    result = minhash.near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in result) == [
        (0, 2, 5), (5, 2, 5), (5, 2, 5), (7, 0, 7)]


def test_a_text_of_megabytes_is_linked_with_its_near_copy(spark):
    words = [f"w{i * 7919 % 300007}" for i in range(300_000)]
    result = minhash.near_duplicates(table(spark, [" ".join(words), " ".join(words[:-5]), "short text"]))
    assert found(result) == [(0, 299_996, 0), (1, 299_991, 0), (2, 1, 2)]


def test_the_second_permutation_never_maps_two_places_to_one():
    places = np.random.default_rng(3).permutation(1 << 20).astype(np.uint32) * np.uint32(4097)
    assert len(np.unique(minhash.ranked(places.copy()))) == len(np.unique(places))


def test_signatures_estimate_the_similarity():
    a, b = np.arange(3000, dtype=np.uint64), np.arange(1000, 4000, dtype=np.uint64)
    scatter = np.uint64(0x9E3779B97F4A7C15)
    agree = minhash.signature(a * scatter, 1024) == minhash.signature(b * scatter, 1024)
    assert abs(agree.mean() - 0.5) < 0.06
