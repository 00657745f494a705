"""Customers that are probably one company under several ids.

Comparing all names with each other would not scale. Two names can only be similar if
they share two of their rarest letter sequences, so only names that do are compared, and
each such pair once. No pair is lost that way. Equal names are handled once, however many
customers bear them.

The names hold few bytes but make many pairs, so they are dealt out by number, not by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans.common import parts_for
from tradewise.sources.tables import Tables

LENGTH = 3
KEYS = ["country", "name"]
NAMES_PER_PART = 5_000
# Names that share a mark are compared in blocks of about this many, each by a task of its own.
BLOCK = 1_000


def sequences(name: Column) -> Column:
    """The distinct sequences of ``LENGTH`` characters of a name that has at least one."""
    starts = F.sequence(F.lit(1), F.char_length(name) - LENGTH + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(LENGTH))))


def _as_number(part: Column) -> Column:
    """The code points of a sequence as one number, as numbers compare faster than texts."""
    return sum(F.shiftleft(F.ascii(F.substring(part, i + 1, 1)).cast("long"), 21 * i) for i in range(LENGTH))


def _rarest_first(names: DataFrame) -> DataFrame:
    """(country, name, parts, n): the sequences of every name as numbers, those in the fewest names first."""
    listed = (names.select(*KEYS, F.explode(sequences(F.col("name"))).alias("part"))
              .withColumn("part", _as_number(F.col("part"))))
    held = listed.groupBy("part").agg(F.count("*").alias("holders"))
    return (listed.join(held, "part").groupBy(*KEYS)
            .agg(F.array_sort(F.collect_list(F.struct("holders", "part")))["part"].alias("parts"))
            .withColumn("n", F.size("parts")))


def _marks(shared: Column, single: Column) -> Column:
    """Every two of a name's rarest sequences, if it shares ``shared`` or more with a similar name.

    Where one shared sequence may be enough (``single``), each sequence is also a mark with itself.
    """
    rarest = F.slice("parts", F.lit(1), F.col("n") - shared + 2)
    twos = F.flatten(F.transform(rarest, lambda p, i: F.transform(
        F.slice(rarest, i + 2, F.col("n")), lambda q: F.struct(p.alias("p"), q.alias("q")))))
    ones = F.transform("parts", lambda p: F.struct(p.alias("p"), p.alias("q")))
    return F.inline(F.when(single, F.concat(twos, ones)).otherwise(twos))


def similar_names(names: DataFrame, least: float, parts: int) -> DataFrame:
    """(country, name_a, name_b, name_similarity) for different names of ``least`` similarity or more.

    A name of n sequences shares at least ``least`` * n with a similar one, and at least
    ``2 * least / (1 + least)`` * n with one that has no fewer. So the first two that they share
    are among the rarest of both. ``parts`` is the number of tasks that compare names.
    """
    few = 2 * least / (1 + least)
    with_longer, with_any = (F.ceil(F.col("n") * share - 1e-9) for share in (few, least))
    named = _rarest_first(names)
    short = named.select("*", _marks(with_longer, with_longer < 2))
    long = named.select("*", _marks(with_any, F.ceil(with_any * few - 1e-9) < 2))
    mark = ["country", "p", "q"]
    common = (long.groupBy(*mark).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
              .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    key = [*mark, "block"]
    a = (short.join(F.broadcast(common), mark, "left")
         .withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
         .select(*key, F.col("name").alias("name_a"), F.col("parts").alias("parts_a"), F.col("n").alias("n_a")))
    b = (long.join(F.broadcast(common), mark, "left")
         .withColumn("block", F.pmod(F.hash("name"), blocks).cast("int"))
         .select(*key, F.col("name").alias("name_b"), F.col("parts").alias("parts_b"), F.col("n").alias("n_b")))
    fits = ((F.struct("n_a", "name_a") < F.struct("n_b", "name_b"))
            & (F.col("n_a") >= F.col("n_b") * least - 1e-9))
    both = F.col("both")
    # A pair meets at every mark that it shares, and counts at the first.
    second = F.when(F.ceil(F.col("n_a") * few - 1e-9) < 2, both[0]).otherwise(F.get(both, F.lit(1)))
    shared = F.size(both)
    return (a.repartition(parts, *key).join(b.repartition(parts, *key).hint("shuffle_hash"), key).where(fits)
            # Exploding a list of one keeps Spark from working out ``both`` again for every use.
            .withColumn("both", F.explode(F.array(F.array_intersect("parts_a", "parts_b"))))
            .where((both[0] == F.col("p")) & (second == F.col("q")))
            .withColumn("name_similarity", shared / (F.col("n_a") + F.col("n_b") - shared))
            .where(F.col("name_similarity") >= least)
            .select("country", "name_a", "name_b", "name_similarity"))


def find_duplicate_customers(spark: SparkSession, base_dir: str, least: float = 0.6) -> DataFrame:
    """Pairs of customers in one country whose names have at least ``least`` of their letter sequences in common.

    Only letters and digits of a name count, in lower case. Every pair comes once, the
    smaller id first. Customers without a country or with fewer than three letters and
    digits are in no pair.
    """
    name = F.lower(F.regexp_replace("company_name", r"[^\p{L}\p{N}]", ""))
    country = F.upper(F.trim("country"))
    table = Tables(spark, base_dir).customers
    parts = parts_for(table, NAMES_PER_PART)
    customers = (table.select("customer_id", country.alias("country"), name.alias("name"))
                 .where((F.char_length("name") >= LENGTH) & F.col("country").isNotNull())
                 .repartition(parts, *KEYS))
    similar = similar_names(customers.select(*KEYS).distinct(), least, parts)
    one = customers.toDF("first", "country", "name_a")
    other = customers.toDF("second", "country", "name_b")
    unlike = similar.join(one, ["country", "name_a"]).join(other, ["country", "name_b"])
    equal = one.join(other.withColumnRenamed("name_b", "name_a"), ["country", "name_a"]).where(
        "first < second").withColumn("name_similarity", F.lit(1.0))
    columns = [F.least("first", "second").alias("customer_a"), F.greatest("first", "second").alias("customer_b"),
               "name_similarity"]
    return unlike.select(*columns).unionByName(equal.select(*columns))


FIND_DUPLICATE_CUSTOMERS_SQL = r"""
WITH n AS (
    SELECT customer_id, upper(trim(country)) AS country,
           lower(regexp_replace(company_name, '[^\p{L}\p{N}]', '', 'g')) AS name
    FROM customers WHERE country IS NOT NULL
), p AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) AS parts
    FROM n WHERE length(name) >= 3
), s AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
           len(list_intersect(a.parts, b.parts)) AS shared, len(a.parts) + len(b.parts) AS total
    FROM p a JOIN p b ON a.country = b.country AND a.customer_id < b.customer_id
)
SELECT customer_a, customer_b, CAST(shared AS DOUBLE) / (total - shared) AS name_similarity
FROM s WHERE CAST(shared AS DOUBLE) / (total - shared) >= 0.6"""
