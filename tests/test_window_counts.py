"""Counts per window at scale: what is sorted and shuffled, and ties, nulls and small windows in rankings."""

from pyspark.sql import functions as F

from tidemark.operators.ranking import top_counts, top_n
from tidemark.operators.traffic import hot_items, hot_items_report
from tidemark.operators.windows import cumulative_window_agg


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_ranking_by_limits_equals_sorting_all(spark):
    """Made-up counts: a window of ties only, one with many different counts, one with fewer items than ranks, and null items."""
    ties = spark.range(3000).selectExpr("1 AS w", "id AS item", "1L AS cnt")
    mixed = spark.range(3000).selectExpr("2 AS w", "id AS item", "pmod(xxhash64(id), 40) AS cnt")
    few = spark.range(3).selectExpr("3 AS w", "id AS item", "id AS cnt")
    nulls = spark.range(20).selectExpr("4 AS w", "IF(id = 7, NULL, id) AS item", "2L AS cnt")
    df = ties.unionAll(mixed).unionAll(few).unionAll(nulls)
    want = top_n(df, ["w"], [F.col("cnt").desc(), F.col("item").asc()], 5)
    got = top_counts(df, "w", "item", 5)
    assert got.columns == want.columns
    rows = sorted(map(str, got.collect()))
    assert len(rows) == 18 and rows == sorted(map(str, want.collect()))


def test_hot_items_sorts_only_rows_within_their_windows_limits(spark, capsys):
    views = spark.range(100).selectExpr("id AS item_id", "timestamp_seconds(id * 60) AS event_time")
    ranking = plan(hot_items(views), capsys).split("WindowGroupLimit [window_end", 2)[2].splitlines()
    assert "Sort" in ranking[1] and any("BroadcastHashJoin" in line for line in ranking[2:6])


def test_report_is_made_from_rows_within_the_limits(spark, capsys):
    views = spark.range(100).selectExpr("id % 7 AS item_id", "timestamp_seconds(id * 60) AS event_time")
    report = hot_items_report(hot_items(views))
    assert "BroadcastHashJoin" in plan(report, capsys)
    first = report.orderBy("window_end").first()["report"]
    assert first == "window_end=1970-01-01 00:05:00\n" + "\n".join(f"No.{i + 1} item={i} count=1" for i in range(5))


def test_cumulative_counts_shuffle_once(spark, capsys):
    events = spark.range(100).selectExpr("id % 3 AS user_id", "timestamp_seconds(id * 60) AS event_time")
    counts = cumulative_window_agg(events, "event_time", 1800, 3600, ["user_id"])
    assert plan(counts, capsys).count("Exchange") == 1
    assert sum(r["cnt"] for r in counts.where("window_end = window_start + INTERVAL 1 HOUR").collect()) == 100
