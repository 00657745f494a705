"""Quality rules: one pass fills a ledger of failure bits, policies read the bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so a policy is only a mask: changing which rules count,
or asking what a rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.llm.texts import WORDS, map_texts, read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, kana, Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                      "\U00020000-\U0003ffff]+")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_lines long, n_letters long, n_capitals long, n_stutters long, n_unspaced long")

# Rules in the order of their bits; each is true where a document fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars - n_unspaced > 20 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "capitals": "2 * n_capitals > n_letters",
    "stutters": "10 * n_stutters > 3 * n_words",  # words that equal the word before them
}

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words: list[str], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def measure(text: str) -> tuple:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = WORDS(text)
    solid = "".join(words)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), len(solid), sum(map(solid.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(str.isalpha, solid)), sum(map(str.isupper, solid)),
            sum(map(eq, words, words[1:])),
            0 if solid.isascii() else len(solid) - len(UNSPACED.sub("", solid)))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measurements and ``failed``, one bit per failed rule, for every row.

    A null or empty text has no words: its measurements are 0 and it fails
    ``few_words``. Repeated rows are judged one by one; other columns stay.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return map_texts(docs, lambda: measure, MEASURES, text_col).withColumn("failed", failed)


def passes(policy: str):
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per combination of bits, so what is left has at
    most one row per combination, whatever the number of documents.
    """
    combos = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    names = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit"))
                      for r in POLICIES[policy]))
    failing = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (combos.withColumn("r", F.explode(names)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(failing, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("rejected_by_it_alone")))


def document_quality(spark: SparkSession, base_dir: str, policy: str = "v1") -> DataFrame:
    """Judge every document: measurements, the base rules and the policy's verdict."""
    rows = ledger(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~passes("base")).alias("base_failed"),
                       (passes("base") & passes(policy)).alias("kept"), "failed")
