"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradewise.session import work_dir


# A word is what stands between ASCII white space.
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: Column) -> Column:
    """Which of five folds a document is in, from its id alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], fields: str,
              text_col: str = "text") -> DataFrame:
    """Replace the text of each row by what a function returns for it.

    ``start`` runs once per task and returns the function; ``fields`` declares
    its results as a DDL string. A null text is passed as an empty one. The other
    columns stay, but for those named like a result, which the result replaces.
    Rows keep their partition, so nothing is shuffled.
    """
    made = StructType.fromDDL(fields)
    gone = {text_col.lower(), *(f.name.lower() for f in made)}
    kept = [f for f in docs.schema if f.name.lower() not in gone]
    schema = StructType([*kept, *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, out = start(), to_arrow_schema(schema)
        for batch in batches:
            rows = [measure(text.as_py() or "") for text in batch.column(len(kept))]
            columns = zip(*rows) if rows else [()] * len(made)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(out)[len(kept):])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *arrays], schema=out)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept),
                       F.col(f"`{text_col}`")).mapInArrow(run, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write to a new folder under the shared checkpoint folder and read it from there.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
