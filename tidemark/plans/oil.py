"""Jobs over equipment oil-sample lines (acidity, viscosity, water content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregates import weighted_mean
from tidemark.operators.ordered import with_previous
from tidemark.sources.ingest import parse_metric_lines
from tidemark.sources.tables import read_table


def parsed_oil_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_metric_lines(read_table(spark, data_dir, "oil_lines"))


def oil_metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named metric of each valid sample line."""
    ok = parsed_oil_lines(spark, data_dir).where(F.col("status") == "ok")
    # ok lines always carry three metrics; explode_outer avoids the optimizer adding a
    # non-empty-array filter that would re-run the whole parse inside the scan filter.
    return ok.select("line_no", "equip_id", "ts", F.explode_outer("metrics").alias("m")).select(
        "line_no", "equip_id", "ts", "m.metric", "m.value")


def oil_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that do not parse, with their line numbers (the rejects output)."""
    return parsed_oil_lines(spark, data_dir).where(F.col("status") == "rejected").select("line_no", "line")


OIL_METRIC_INGEST_SQL = r"""
WITH s AS (SELECT line_no, line, string_split(line, ',') AS p FROM oil_lines WHERE NOT regexp_full_match(line, '\s*')),
f AS (SELECT *, CASE WHEN regexp_full_match(coalesce(p[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(p[2], '%Y-%m-%d %H:%M:%S') END AS ts FROM s),
m AS (SELECT line_no, p[1] AS equip_id, ts, len(p) AS nf, i,
             split_part(p[i], ':', 1) AS metric,
             CASE WHEN strpos(p[i], ':') > 0 THEN substr(p[i], strpos(p[i], ':') + 1) END AS num
      FROM f, range(3, 6) AS q(i) WHERE len(p) = 5),
ok AS (SELECT line_no FROM m GROUP BY line_no, equip_id, ts
       HAVING min(CASE WHEN length(metric) > 0 AND regexp_full_match(coalesce(num, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN 1 ELSE 0 END) = 1
          AND count(DISTINCT metric) = 3 AND length(equip_id) > 0 AND ts IS NOT NULL)
SELECT m.line_no, m.equip_id, m.ts, m.metric, CAST(m.num AS DOUBLE) AS value FROM m JOIN ok USING (line_no)
"""


def timed_growth_alerts(spark: SparkSession, data_dir: str, growth: float = 1.1) -> DataFrame:
    """``oil_growth_alert`` with ``trigger_ts``, the time of the reading that triggers an alert."""
    metrics = oil_metric_ingest(spark, data_dir)
    order = [F.col("ts"), F.col("line_no")]
    bucket = F.floor(F.unix_seconds(F.col("ts")) / 86400)
    prev = with_previous(metrics, ["equip_id", "metric"], order, bucket, ["value", "line_no"], k=2)
    a, b, c = F.col("prev2_value"), F.col("prev1_value"), F.col("value")
    alerts = prev.where((b > F.lit(growth) * a) & (c > F.lit(growth) * a))
    rows = F.array(
        F.struct(F.lit("first").alias("role"), F.col("prev1_line_no").alias("line_no"), b.alias("value")),
        F.struct(F.lit("second").alias("role"), F.col("line_no").alias("line_no"), c.alias("value")),
    )
    return alerts.select(F.col("line_no").alias("trigger_line_no"), "metric", "equip_id", a.alias("baseline"),
                         F.explode(rows).alias("r"), F.col("ts").alias("trigger_ts")).select(
        "trigger_line_no", "metric", "r.role", "equip_id", "r.line_no", "r.value", "baseline", "trigger_ts")


def oil_growth_alert(spark: SparkSession, data_dir: str, growth: float = 1.1) -> DataFrame:
    """When two consecutive readings of a metric both exceed the reading before them by
    more than 10%, one row for each of the two (roles ``first`` and ``second``)."""
    return timed_growth_alerts(spark, data_dir, growth).drop("trigger_ts")


OIL_GROWTH_ALERT_SQL = f"""
WITH m AS ({OIL_METRIC_INGEST_SQL}),
w AS (SELECT *, lag(value, 1) OVER o AS b, lag(value, 2) OVER o AS a, lag(line_no, 1) OVER o AS bl
      FROM m WINDOW o AS (PARTITION BY equip_id, metric ORDER BY ts, line_no)),
x AS (SELECT * FROM w WHERE b > 1.1 * a AND value > 1.1 * a)
SELECT line_no AS trigger_line_no, metric, 'first' AS role, equip_id, bl AS line_no, b AS value, a AS baseline FROM x
UNION ALL
SELECT line_no AS trigger_line_no, metric, 'second' AS role, equip_id, line_no, value, a AS baseline FROM x
"""


def oil_daily_average(spark: SparkSession, data_dir: str, offset_s: int = 8 * 3600) -> DataFrame:
    """Mean of each metric per equipment per local day (UTC+8)."""
    metrics = oil_metric_ingest(spark, data_dir)
    day = F.date_from_unix_date(F.floor((F.unix_seconds("ts") + F.lit(offset_s)) / 86400).cast("int"))
    return (metrics.groupBy("equip_id", "metric", day.alias("day"))
                   .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("readings")))


OIL_DAILY_AVERAGE_SQL = f"""
SELECT equip_id, metric, CAST(ts + INTERVAL 8 HOUR AS DATE) AS day, avg(value) AS avg_value, count(*) AS readings
FROM ({OIL_METRIC_INGEST_SQL}) GROUP BY 1, 2, 3
"""


def oil_weighted_mean(spark: SparkSession, data_dir: str, metric: str = "AE") -> DataFrame:
    """Weighted mean viscosity (``AE``) per equipment, every sample weighted 1."""
    readings = oil_metric_ingest(spark, data_dir).where(F.col("metric") == metric).withColumn("w", F.lit(1))
    return weighted_mean(readings, ["equip_id"], "value", "w")


OIL_WEIGHTED_MEAN_SQL = f"""
SELECT equip_id, count(*) AS weight_sum, sum(value) / count(*) AS weighted_mean
FROM ({OIL_METRIC_INGEST_SQL}) WHERE metric = 'AE' GROUP BY equip_id
"""
