"""The corpus pipeline on a small corpus with one document for each case.

All texts are made up for the tests, the credential in them too.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tradewise.llm import bpe
from tradewise.llm.texts import stored

# Extra columns are named like those that the operators make.
SCHEMA = ("doc_id long, lang string, text string, source string, failed string, n_words string, "
          "component_id string, place string, text_hash string, rank string")
ITEM = "Tom has 3 apples and Tom buys 5 apples more in 2 days how many apples does Tom have"
KEY = "".join(random.Random(5).choices("0123456789abcdef", k=40))


def prose(seed: int, n: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randrange(3, 9))) for _ in range(n))


def save(spark, folder: str, rows: list[tuple]) -> str:
    full = [(i, "en", text, None, "a", "b", "c", "d", "e", "f") for i, text in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def run_stages(spark, folder: str):
    """The documents that leave the last stage but one, and the encoded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
    return docs, corpus_pipeline.STAGES[-1][1](spark, docs, folder)


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    secrets = [(100 + i, f'{prose(100 + i, 40)} token = "{KEY[i:] + KEY[:i]}" {prose(200 + i, 40)}') for i in range(20)]
    rows = [(1, prose(1)), (2, prose(2)), (2, prose(2)), (3, prose(2)), (4, prose(4)), (4, prose(5)),
            (None, prose(6)), (None, prose(7)), (None, prose(1)), (5, None), (6, ""), (7, "too short"),
            (8, f"{prose(8)} {ITEM} {prose(9)}"), (None, f"{prose(10)} {ITEM} {prose(11)}"), *secrets,
            (None, f'{prose(50, 40)} token = "{KEY[::-1]}" {prose(51, 40)}')]
    docs, encoded = run_stages(spark, save(spark, str(tmp_path_factory.mktemp("corpus")), rows))
    return docs.collect(), encoded.collect()


def test_each_clean_text_stays_once(outcome):
    kept = sorted((r.doc_id or 0, r.text) for r in outcome[0] if "token = " not in r.text)
    assert kept == sorted([(1, prose(1)), (2, prose(2)), (4, prose(4)), (4, prose(5)),
                           (0, prose(6)), (0, prose(7))])
    assert {(r.failed, r.n_words, r.component_id, r.place, r.text_hash, r.rank) for r in outcome[0]} == {tuple("abcdef")}


def test_secrets_are_cut_out_of_their_texts(outcome):
    held = [r.text for r in outcome[0] if "token = " in r.text]
    assert len(held) == 21 and all('token = "[secret]" ' in text for text in held)


def test_texts_are_encoded(outcome):
    codec = bpe.codec(bpe.vocabulary_path())
    assert sorted(r.ids for r in outcome[1]) == sorted(codec.encode(r.text) for r in outcome[0])


def test_no_documents_give_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, str(tmp_path), [])).collect() == []
