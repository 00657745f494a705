"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the ``docs`` of the next one. All stages but the last
return the columns of the documents, whatever their names.

Ids may be null or repeated: every stored row is a document of its own. Of repeated
rows one stays, as of all near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm import bpe, quality, secrets, simhash, templates
from tradewise.llm.texts import read_table, stored


def stored_rows(docs: DataFrame) -> DataFrame:
    """Per row: ``place``, where it is stored, its ``text``, and ``doc`` with the other columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct("_metadata.file_path", "_metadata.row_index").alias("place"),
                       "text", F.struct(*others).alias("doc"))


def documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents back from their stored rows."""
    return rows.select(*("text" if c == "text" else F.col(f"doc.`{c}`") for c in columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    rows = stored_rows(docs).select("text", "doc", F.col("text").alias("judged"))
    return documents(quality.ledger(rows, "judged").where(quality.passes("v1")), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows = stored_rows(docs)
    doc_id = F.col("doc.doc_id")
    ranked = rows.select(F.struct(doc_id.isNull().alias("unnamed"), doc_id, "place").alias("rank"), "text")
    groups = simhash.near_duplicates(ranked, "rank")
    first = groups.where("rank.place = component_id.place").select("rank.place")
    return documents(rows.join(first, "place", "left_semi"), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    rows = stored_rows(docs)
    found = templates.leaks(rows.select(F.col("place").alias("doc_id"), "text"),
                            read_table(spark, sf_dir, "benchmark"))
    # Once stored, Spark knows the size of this list, and need not shuffle all texts for a short one.
    held = stored(found.select(F.col("doc_id").alias("place")).distinct(), "benchmark-holders")
    return documents(rows.join(held, "place", "left_anti"), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redacted(docs, secrets.secrets(docs, "source"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to token ids; the decoded text can be had back from them."""
    return bpe.encoded(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
