"""Each customer's chance of ordering in the next 30 days.

Time is cut into periods of 30 days, counted back from the latest order. A customer is
described by the number of orders in the three and in the twelve periods before a cut-off.
The chance is how often customers like that ordered in the period after earlier cut-offs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans.common import orders
from tradewise.sources.tables import Tables

DAYS = 30
SHORT, LONG = 3, 12
# Earlier cut-offs from which the chances are learned.
CUTOFFS = 12
# A kind of customer seen this many times counts as much as the overall chance.
PRIOR = 10.0


def customers_at_cutoffs(dated: DataFrame) -> DataFrame:
    """(customer_id, cutoff, recent, yearly, hit) for every cut-off before which the customer had ordered.

    Cut-off k lies k periods before the end of the data; ``hit`` tells whether an order
    came in the period after it, and is null for the end itself.
    """
    latest = dated.agg(F.max("order_date").alias("day")).scalar()
    period = F.floor(F.datediff(latest, "order_date") / DAYS).cast("int")
    counts = dated.groupBy("customer_id", period.alias("period")).agg(F.count("*").alias("n"))
    needed = F.when(F.col("period") <= CUTOFFS + 1 + LONG, F.struct("period", "n"))
    customers = counts.groupBy("customer_id").agg(F.max("period").alias("oldest"), F.collect_list(needed).alias("periods"))

    def placed(first: Column, n: int) -> Column:
        inside = F.filter("periods", lambda p: (p["period"] >= first) & (p["period"] < first + n))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda total, p: total + p["n"])

    cutoff = F.col("cutoff")
    return (customers.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.least("oldest", F.lit(CUTOFFS + 1)))))
            .select("customer_id", "cutoff", placed(cutoff, SHORT).alias("recent"), placed(cutoff, LONG).alias("yearly"),
                    F.when(cutoff > 0, placed(cutoff - 1, 1) > 0).alias("hit")))


def predict_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's chance of an order in the 30 days after the latest order, tested on the last 30.

    ``test_probability`` is what would have been said 30 days earlier, learned from older
    orders alone; ``ordered`` tells what then happened. Both are null for customers who had
    never ordered by then.
    """
    t = Tables(spark, base_dir)
    dated = (orders(t).where("order_date is not null").select("customer_id", "order_date")
             .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    kind = [F.least("recent", F.lit(8)).alias("recent_kind"), F.round(3 * F.log2(F.col("yearly") + 1)).alias("yearly_kind")]
    seen = customers_at_cutoffs(dated).select("*", *kind)

    def learned(first: int, name: str) -> list[Column]:
        used = F.col("cutoff").between(first, first + CUTOFFS - 1)
        return [F.count_if(used).alias(f"{name}_n"), F.count_if(used & F.col("hit")).alias(f"{name}_hits")]

    # There are at most a few hundred kinds of customers, whatever their number.
    kinds = seen.groupBy("recent_kind", "yearly_kind").agg(*learned(2, "test"), *learned(1, "next"))
    overall = kinds.agg(*(((F.coalesce(F.sum(f"{m}_hits"), F.lit(0)) + 1) / (F.coalesce(F.sum(f"{m}_n"), F.lit(0)) + 2))
                          .alias(m) for m in ("test", "next")))
    chances = kinds.withColumn("overall", overall.select(F.struct("test", "next")).scalar()).select(
        "recent_kind", "yearly_kind",
        *(((F.col(f"{m}_hits") + PRIOR * F.col(f"overall.{m}")) / (F.col(f"{m}_n") + PRIOR)).alias(m)
          for m in ("test", "next")))
    asked = seen.where("cutoff <= 1").join(F.broadcast(chances), ["recent_kind", "yearly_kind"])
    test = F.col("cutoff") == 1
    return asked.groupBy("customer_id").agg(
        F.max(F.when(test, F.col("hit"))).alias("ordered"), F.max(F.when(test, F.col("test"))).alias("test_probability"),
        F.max(F.when(~test, F.col("next"))).alias("next_probability"))
