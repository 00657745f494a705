"""Benchmark decontamination that also catches questions with changed parameters.

Numbers, names and units become typed placeholders. Windows of the resulting
templates are joined by hash between benchmark and documents. A document leaks an
item if it holds most of the item's windows and fills their slots consistently:
each number, name or unit of the item always stands for the same one in the text.

Names are told by their capitals, which a copy in another letter case has elsewhere.
So every window has a second form, where names are plain words and case is ignored.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.llm.texts import read_table, stored

WINDOW = 5
SHARE = 0.8
TOKENS = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*").findall
# Units of measure, time and money that a question can swap.
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres
    g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years dollar dollars cent cents euro euros
    percent degree degrees mph kmh watt watts volt volts
""".split())
# Window hashes sent to every task at once; a larger benchmark takes several passes.
BLOCK = 1 << 20
REMEMBERED = 300_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def placeholder(token: str, names: bool = True) -> str | None:
    """The slot a token fills, or None for a plain word; without ``names``, names are plain words."""
    if token[0].isdigit():
        return "<number>"
    if token.lower() in UNITS:
        return "<unit>"
    return "<name>" if names and token[0].isupper() and (len(token) == 1 or not token.isupper()) else None


class Templates(dict):
    """Turns texts into template windows; numbers the words it has seen and remembers their hashes."""

    def __init__(self):
        self.hashes = array("Q")

    def __missing__(self, token: str) -> int:
        self.hashes.extend(xxhash.xxh64_intdigest(placeholder(token, names) or token.casefold())
                           for names in (True, False))
        number = self[token] = len(self)
        return number

    def windows(self, text: str) -> tuple[list[str], np.ndarray]:
        """The tokens of a text and, for each window of ``WINDOW`` of them, the hashes of its two forms."""
        tokens = TOKENS(text)
        if len(tokens) < WINDOW:
            return tokens, np.empty((0, 2), dtype=np.int64)
        if len(self) >= REMEMBERED:
            self.clear()
            self.hashes = array("Q")
        numbers = np.array([self[t] for t in tokens])
        codes = np.frombuffer(self.hashes, dtype=np.uint64).reshape(-1, 2)[numbers]
        mixed = np.zeros((len(codes) - WINDOW + 1, 2), dtype=np.uint64)
        for i in range(WINDOW):
            mixed = (mixed ^ codes[i:len(codes) - WINDOW + 1 + i]) * STEP
            mixed ^= mixed >> np.uint64(29)
        return tokens, mixed.view(np.int64)


def slots(tokens: list[str], start: int, names: bool) -> tuple[list[int], list[str]]:
    """The placeholders of one window: their places in the text and what fills them, in any case."""
    places = [i for i in range(start, start + WINDOW) if placeholder(tokens[i], names)]
    return places, [tokens[i].casefold() for i in places]


def template_windows(texts: DataFrame, id_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, named, position, window, places, fillers, windows in the text), a row for each form of a window.

    ``named`` says that names are slots in this form. If ``wanted`` is given, only these
    windows are returned, and only once where both forms are the same.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(np.sort(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                tokens, hashes = templates.windows(text.as_py() or "")
                taken = np.ones(hashes.shape, dtype=bool)
                if shared is not None:
                    known = shared.value
                    taken[:, 1] = hashes[:, 0] != hashes[:, 1]
                    sought = hashes[taken]
                    at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
                    taken[taken] = known[at] == sought
                rows += [(i, form == 0, p, hashes[p, form], *slots(tokens, p, form == 0), len(hashes))
                         for p, form in np.argwhere(taken).tolist()]
            if rows:
                row, *columns = zip(*rows)
                types = [pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, columns, types)],
                    [id_col, "named", "position", "window", "places", "fillers", "windows"])

    key = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, "text").where(F.col(id_col).isNotNull()).mapInArrow(
        cut, f"`{id_col}` {key}, named boolean, position long, window long, places array<long>, "
             "fillers array<string>, windows long")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, changed): documents that hold a benchmark item.

    ``share`` of the item's windows are in the document, 0.8 or more. As many of its
    slots have to be consistent: what the item names twice is one thing in the text
    too. ``changed`` says that it is another thing than in the item. Items and texts
    of fewer than five tokens, nulls among them, match nothing. A copy in another letter
    case is found if it has the names of the item. Each text is an item or document of
    its own, also if its id is null or shared, and has its own rows; repeated rows count once.

    Some windows, such as five numbers in a row, stand in many items and texts. A text that
    holds an item has at least one of the item's rarest windows, so only those pair the two up.
    """
    docs, texts = (df.select(F.struct(name, F.xxhash64("text").alias("text_hash")).alias(name), "text")
                   for df, name in ((docs, "doc_id"), (benchmark, "item_id")))
    items = stored(template_windows(texts, "item_id").dropDuplicates(["item_id", "named", "position"])
                   .withColumnRenamed("fillers", "asked"), "benchmark-windows")
    windows = items.select("window").distinct()
    blocks = max(1, math.ceil(windows.count() / BLOCK))
    found = None
    for block in range(blocks):
        wanted = windows.where(F.pmod("window", F.lit(blocks)) == block).toPandas()["window"].to_numpy()
        if len(wanted):
            part = template_windows(docs, "doc_id", wanted).select("doc_id", "window", "fillers")
            found = part if found is None else found.unionByName(part)
    if found is None:
        ids = ", ".join(f"{name} {df.select(f'{name}.{name}').schema[0].dataType.simpleString()}"
                        for df, name in ((docs, "doc_id"), (texts, "item_id")))
        return docs.sparkSession.createDataFrame([], f"{ids}, share double, changed boolean")

    pair = ["doc_id", "item_id", "named"]
    found = stored(found.distinct(), "document-windows")
    held = found.select("doc_id", "window").distinct()
    holders = items.groupBy("window").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("item_id", "named").orderBy("holders", "position")
    rare = (items.join(holders, "window").withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("windows") - F.ceil(F.col("windows") * SHARE) + 1))
    candidates = held.join(rare.select("item_id", "named", "window"), "window").select(pair).distinct()
    covered = (candidates.join(items, ["item_id", "named"]).join(held, ["doc_id", "window"]).groupBy(pair)
               .agg((F.count("*") / F.first("windows")).alias("share")).where(F.col("share") >= SHARE))
    covered = stored(covered, "template-matches")
    filled = (covered.join(items, ["item_id", "named"]).join(found, ["doc_id", "window"])
              .select(*pair, F.explode(F.arrays_zip("places", "asked", "fillers")).alias("slot"))
              .select(*pair, "slot.*").distinct())
    # What most places of a thing in the item stand for in the text; itself, if that is as likely.
    votes = filled.groupBy(*pair, "asked", "fillers").count()
    meant = votes.groupBy(*pair, "asked").agg(F.max_by("fillers", F.struct(
        "count", F.col("fillers") == F.col("asked"), "fillers")).alias("meant"))
    agreed = F.countDistinct(F.when(F.col("fillers") == F.col("meant"), F.col("places")))
    consistent = filled.join(meant, [*pair, "asked"]).groupBy(pair).agg(
        (agreed / F.countDistinct("places")).alias("agreed"),
        F.bool_or(F.col("meant") != F.col("asked")).alias("changed"))
    return (covered.join(consistent, pair, "left").where(F.coalesce("agreed", F.lit(1.0)) >= SHARE)
            .groupBy("doc_id", "item_id").agg(
                F.max("share").alias("share"), F.coalesce(F.bool_or("changed"), F.lit(False)).alias("changed"))
            .select("doc_id.doc_id", "item_id.item_id", "share", "changed"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
