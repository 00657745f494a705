"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewise.llm.texts import stored


def _to_smallest(links: DataFrame, inclusive: bool) -> DataFrame:
    """Point the neighbours ``v`` of every ``u`` at the smallest of them all.

    With ``inclusive``, links go both ways and only larger neighbours move;
    else they lead from larger to smaller ids and ``u`` itself moves too.
    """
    if inclusive:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        moved = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "least").alias("v"))
    else:
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        moved = links.join(least, "u").where("v != least").select(
            F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
                least.select("u", F.col("least").alias("v")))
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """(u, v) with u > v in; (u, v) out, v being the smallest id reachable from u.

    Ids that are the smallest of their component are not listed. Each pass
    shortens all paths at once, so the passes grow with the logarithm of the
    longest path, and each is written to the shared folder. No links, no rows.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = stored(links.distinct(), "components")
    before, now = None, state(links)
    while now != before:
        links = stored(_to_smallest(_to_smallest(links, True), False), "components")
        before, now = now, state(links)
    return links
