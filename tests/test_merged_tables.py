"""Batches merged into keyed tables, in order and one of them twice, equal one run over everything."""

import os

import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from tidemark.plans import customers, orders
from tidemark.sources.tables import read_table
from tidemark.streaming.merging import latest_profiles, merge_batch, profile_histories, read_merged


@pytest.mark.parametrize(("job", "merge"), [(customers.customer_profile_upsert, latest_profiles), (customers.customer_history, profile_histories)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_batches_equal_one_run(spark, scratch_dir, job, merge, folder):
    data_dir, path = os.path.join(data_root(), folder), os.path.join(scratch_dir, "table")
    profiles = customers.profile_messages(customers.parse_customer_messages(read_table(spark, data_dir, "customer_msgs")))
    last = profiles.agg(F.max("msg_offset")).first()[0]
    assert read_merged(spark, path) is None
    for batch in (0, 1, 1, 2, 2):
        merge_batch(profiles.where(F.floor(F.col("msg_offset") * 3 / (last + 1)) == batch), batch, path, "cust_id", merge, buckets=8)
    want = job(spark, data_dir)
    assert want.count() > 0
    assert sorted(map(str, read_merged(spark, path).select(*want.columns).collect())) == sorted(map(str, want.collect()))
    merge_batch(profiles.limit(0), 3, path, "cust_id", merge)  # a batch without rows changes nothing
    assert read_merged(spark, path).count() == want.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receipt_delay_ranks(spark, folder):
    """Each percentile is a delay of its group whose rank is off by at most 0.005 of the group."""
    data_dir = os.path.join(data_root(), folder)
    paid = orders.payments(spark, data_dir).groupBy("tx_id").agg(F.min("ts_s").alias("pay_ts"))
    delays = {}
    for r in orders.receipts(spark, data_dir).join(paid, "tx_id").selectExpr("pay_channel", "date_from_unix_date(int(pay_ts div 86400)) d", "ts_s - pay_ts x").collect():
        delays.setdefault((r.pay_channel, r.d), []).append(r.x)
    rows = orders.receipt_delay_percentiles(spark, data_dir).collect()
    assert {(r.pay_channel, r.pay_day): r.receipts for r in rows} == {k: len(v) for k, v in delays.items()}
    for r in rows:
        group = delays[r.pay_channel, r.pay_day]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in group
            assert sum(x < v for x in group) <= (q + 0.005) * len(group) and sum(x <= v for x in group) >= (q - 0.005) * len(group)
