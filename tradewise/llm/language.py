"""Language identification with a bit-sliced Bloom filter of letter trigrams.

Each slot of the filter holds one bit per language. Combining the slots that a
trigram hashes to gives, in one look, all languages that use it. A text's votes
per language, less the votes expected from false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.texts import fold, map_texts, read_table

LETTERS = regex.compile(r"\p{L}+").findall
UNKNOWN = "und"
# A language uses a trigram that makes up at least this share of its trigrams.
# So no language has more than 1 / LEAST_SHARE of them, however large the corpus.
LEAST_SHARE = 2e-5
SLOT_BITS = 20
# Odd multipliers, one per hash function.
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
BLOCK = 1 << 20


def trigrams(text: str) -> np.ndarray:
    """All letter trigrams of a text, word borders included, as three packed code points."""
    plain = " ".join(["", *LETTERS(text.lower()), ""])
    codes = np.frombuffer(plain.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint64)
    packed = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return packed[codes[1:-1] != ord(" ")]


def slots(grams: np.ndarray) -> np.ndarray:
    """The filter slots of trigrams, one row per hash function."""
    return (grams * HASHES[:, None]) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilter:
    """``table``: per slot, one bit for each of ``languages``; ``false_rate``: per language."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        present = np.zeros((1 << SLOT_BITS, len(languages)), dtype=bool)
        for i, language in enumerate(languages):
            present[slots(grams[language]).ravel(), i] = True
        return cls(languages, np.packbits(present, axis=1), present.mean(axis=0) ** len(HASHES))

    def votes(self, grams: np.ndarray) -> np.ndarray:
        """Trigrams of each language, corrected for false positives."""
        found = np.bitwise_and.reduce(self.table[slots(grams)], axis=0)
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
        hits = np.concatenate([np.bincount(column, minlength=256) @ bits for column in found.T])
        hits = hits[:len(self.languages)]
        return np.maximum(0, (hits - len(grams) * self.false_rate) / (1 - self.false_rate))

    def identify(self, text: str) -> tuple[str, float]:
        """The language with most votes (ties: the first by name) and its share of the trigrams."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        votes = self.votes(grams)
        best = int(votes.argmax())
        return self.languages[best], float(min(1.0, votes[best] / len(grams)))


def trigram_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, gram, n) over all rows that have a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            size.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                ["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = trigrams(text.as_py() or "")
                waiting.setdefault(lang, []).append(grams)
                size[lang] = size.get(lang, 0) + len(grams)
                if size[lang] >= BLOCK:
                    yield counted(lang)
        for lang in list(waiting):
            yield counted(lang)

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col), F.col(text_col))
    return (labelled.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Build the filter from all labelled rows; rows without a language are left out.

    What reaches the driver is bounded by ``LEAST_SHARE`` for each language.
    """
    counts = trigram_counts(docs, lang_col, text_col).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    used = counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    grams = used.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    counts.unpersist()
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], dtype=np.int64).view(np.uint64)
                                 for r in grams})


def identified(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if no language was learned.
    """
    return map_texts(docs, lambda: model.identify, "lang_pred string, score double", text_col)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four folds of five."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id")) == 0
    model = learn(docs.where(~held_out))
    return identified(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
