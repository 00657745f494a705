"""Token totals for every context limit, from an exact histogram of text lengths.

Documents are counted per encoded length once. Sums from the long end of that
histogram then answer how much any context limit keeps or cuts, with no further
look at the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.llm.bpe import codec, vocabulary_path
from tradewise.llm.texts import map_texts, read_table, stored

# Lengths that are summed together first, so that no task sees the whole histogram.
BLOCK = 1024


def with_token_counts(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``; a null or blank text has 0."""
    return map_texts(docs, lambda: lambda text: (len(codec(path).encode(text)),),
                     "n_tokens long", text_col)


def histogram(rows: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Documents per length; a null length counts as 0, an empty table gives no rows."""
    return rows.groupBy(F.coalesce(length, F.lit(0)).alias("n_tokens")).agg(
        F.count("*").alias("documents"))


def context_totals(lengths: DataFrame) -> DataFrame:
    """Per length L in a histogram, what a context limit of L tokens means.

    ``tokens``: in documents of this length. ``longer_documents`` and
    ``longer_tokens``: in longer ones. ``kept_tokens``: left of the whole corpus if
    each document is cut to L. ``quantile``: share of documents of at most L tokens.
    """
    rows = lengths.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn(
        "_block", F.floor(F.col("n_tokens") / BLOCK))
    sums = rows.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum("tokens").alias("_t"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    above = sums.select(
        "_block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_above") for c in ("_d", "_t")),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in ("_d", "_t")))
    within = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, -1)
    more = {c: F.coalesce(F.sum(c).over(within), F.lit(0)) for c in ("documents", "tokens")}
    return (rows.withColumns({f"_{c}": total for c, total in more.items()}).join(above, "_block")
            .withColumn("longer_documents", F.col("_documents") + F.col("_d_above"))
            .withColumn("longer_tokens", F.col("_tokens") + F.col("_t_above"))
            .select("n_tokens", "documents", "tokens", "longer_documents", "longer_tokens",
                    (F.col("_t_all") - F.col("longer_tokens")
                     + F.col("n_tokens") * F.col("longer_documents")).alias("kept_tokens"),
                    (1 - F.col("longer_documents") / F.col("_d_all")).alias("quantile")))


def kept_at(totals: DataFrame, limit: int) -> DataFrame:
    """One row: the tokens left if documents are cut to ``limit``, any number from 0 on.

    Between two lengths of the table the total grows by one token per longer document.
    """
    below = F.max(F.when(F.col("n_tokens") <= limit, F.struct("n_tokens", "kept_tokens", "longer_documents")))
    documents = F.sum("documents")
    return totals.agg(below.alias("b"), documents.alias("d")).select(F.coalesce(
        F.col("b.kept_tokens") + (limit - F.col("b.n_tokens")) * F.col("b.longer_documents"),
        F.col("d") * limit, F.lit(0)).alias("kept_tokens"))


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Context totals of all documents under the published word vocabulary."""
    counted = with_token_counts(read_table(spark, base_dir, "documents").select("text"), vocabulary_path())
    # The stored histogram is read several times, the texts once.
    return context_totals(stored(histogram(counted), "length-histogram"))
