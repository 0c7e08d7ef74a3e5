"""Most similar items by the users they share.

Counting shared users pair by pair costs the square of a user's number of items, which one very active user makes
unbounded. So users with many items are treated apart. Items that have the same of these *busy* users are one class,
and all members of a class share equally many busy users with any given item. Among items that share equally many users
with an item, the one with the fewest users is the most similar. So an item that shares busy users only can rank
among an item's first ``n`` only if it is one of the ``n + 1`` smallest of those with as many. Only these are compared.
Pairs that share other users too are counted through those, at most ``busy`` for each row. Nothing is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _smallest(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` items with the fewest users of each group; ties go to the smaller item."""
    order = Window.partitionBy(*keys).orderBy("size", "item")
    return rows.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= n).drop("_at")


def similar_items(interests: DataFrame, item_col: str, user_col: str, n: int = 5, busy: int = 200) -> DataFrame:
    """Per item the ``n`` other items with the highest share of common users (both / either) above 0; ties go to the smaller item.

    Output: ``item, rank, other, users_both, similarity``. Repeated rows change nothing; rows without an item or user take no part.
    ``busy`` is the number of items from which a user is treated apart. It changes the cost only, not the result.
    """
    item, user = F.col(item_col).alias("item"), F.col(user_col).alias("user")
    pairs = interests.select(item, user).where(F.col("item").isNotNull() & F.col("user").isNotNull()).distinct()
    busy_users = pairs.groupBy("user").count().where(F.col("count") >= busy).select("user")
    rows = pairs.join(busy_users.withColumn("_busy", F.lit(True)), "user", "left")

    through_busy = F.sort_array(F.collect_list(F.when(F.col("_busy"), F.col("user"))))
    items = rows.groupBy("item").agg(F.count("*").alias("size"), through_busy.alias("class"))
    classed = items.where(F.size("class") > 0)
    members = classed.select("class").distinct().select("class", F.explode("class").alias("user"))
    overlaps = (members.select("user", F.col("class").alias("a")).join(members.select("user", F.col("class").alias("b")), "user")
                       .groupBy("a", "b").agg(F.count("*").alias("busy_both")))
    first = _smallest(classed, ["class"], n + 1).withColumnRenamed("class", "b")
    first = _smallest(overlaps.join(first, "b").select("a", "busy_both", "item", "size"), ["a", "busy_both"], n + 1)
    by_class = classed.select("item", F.col("class").alias("a")).join(first.select("a", F.col("item").alias("other")), "a")

    others = rows.where(F.col("_busy").isNull()).select("user", "item")
    counted = others.join(others.withColumnRenamed("item", "other"), "user").where(F.col("item") != F.col("other"))
    shared = (counted.select("item", "other", F.lit(1).alias("_n"))
                     .unionAll(by_class.where(F.col("item") != F.col("other")).select("item", "other", F.lit(0).alias("_n")))
                     .groupBy("item", "other").agg(F.sum("_n").alias("_few")))
    traits = items.select("item", "size", "class")
    compared = (shared.join(traits.withColumnRenamed("size", "_size").withColumnRenamed("class", "a"), "item")
                      .join(traits.select(F.col("item").alias("other"), F.col("size").alias("_other_size"), F.col("class").alias("b")), "other"))
    both = F.col("_few") + _common(F.col("a"), F.col("b"))
    scored = (compared.select("item", "other", both.alias("users_both"), (F.col("_size") + F.col("_other_size")).alias("_sizes"))
                      .withColumn("similarity", F.col("users_both") / (F.col("_sizes") - F.col("users_both"))))
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
                  .select("item", "rank", "other", "users_both", "similarity"))


def _common(a: Column, b: Column) -> Column:
    """Number of busy users in both of two lists without repeats."""
    return F.size(F.array_intersect(a, b)).cast("long")
