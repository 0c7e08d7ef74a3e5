"""Written feed tables hold exactly the rows that the account calls loaded and rejected."""

import os

from table_folders import data_root
from tidemark.plans import feeds


def test_written_tables_match_the_account(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    feeds.write_feeds(spark, data_dir, scratch_dir)
    account = {row["feed"]: row for row in feeds.raw_feeds_load(spark, data_dir).collect()}
    assert list(account) == list(feeds.FEEDS)
    rejected = {row["feed"]: row["count"] for row in spark.read.parquet(f"{scratch_dir}/rejected").groupBy("feed").count().collect()}
    for feed, row in account.items():
        assert row["rows_in"] == sum(row[outcome] for outcome in feeds.OUTCOMES)
        assert spark.read.parquet(f"{scratch_dir}/{feed}").count() == row["loaded"] > 0
        assert rejected.get(feed, 0) == row["rejected"]
