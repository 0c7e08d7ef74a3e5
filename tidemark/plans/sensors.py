"""Jobs over raw temperature sensor lines.

All jobs but ``sensor_ingest`` and ``raw_feed_union`` work on the valid
readings; a sensor's readings are ordered by ``ts_s`` then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import monitoring
from tidemark.operators.ordered import with_previous, with_running_totals
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import event_time, tumbling_window_agg
from tidemark.sources.ingest import parse_sensor_lines
from tidemark.sources.tables import read_table


def hour_bucket() -> F.Column:
    """Hour of ``ts_s``: splits one key's ordered rows over several tasks."""
    return F.floor(F.col("ts_s") / 3600)


def reading_order() -> list[F.Column]:
    """A sensor's readings in time order, ties broken by line number."""
    return [F.col("ts_s"), F.col("line_no")]


def parsed_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings: ``line_no, sensor_id, ts_s, temperature`` (plus the temperature text)."""
    return (parsed_sensor_lines(spark, data_dir).where(F.col("status") == "ok")
            .select("line_no", "sensor_id", "ts_s", "temperature", "temp_text"))


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line typed or marked ``blank`` / ``rejected``."""
    return parsed_sensor_lines(spark, data_dir).select("line_no", "sensor_id", "ts_s", "temperature", "status")


# A DuckDB statement of which lines are valid, reused by the sensor reference queries.
SENSOR_INGEST_SQL = r"""
WITH s AS (SELECT line_no, line, string_split(line, ',') AS p FROM sensor_lines),
f AS (SELECT line_no, line, len(p) AS nf,
             regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a,
             regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS b,
             regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS c FROM s),
g AS (SELECT *, CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                     WHEN nf = 3 AND length(a) > 0 AND regexp_full_match(b, '[+-]?[0-9]+')
                          AND TRY_CAST(b AS BIGINT) IS NOT NULL AND regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN 'ok' ELSE 'rejected' END AS status FROM f)
SELECT line_no, CASE WHEN status = 'ok' THEN a END AS sensor_id,
       CASE WHEN status = 'ok' THEN CAST(b AS BIGINT) END AS ts_s,
       CASE WHEN status = 'ok' THEN CAST(c AS DOUBLE) END AS temperature, status
FROM g
"""


READINGS_SQL = f"(SELECT line_no, sensor_id, ts_s, temperature FROM ({SENSOR_INGEST_SQL}) WHERE status = 'ok')"


def temperature_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the sensor's previous reading by more than 10 degrees."""
    alerts = monitoring.jump_alerts(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                    "temperature", hour_bucket(), threshold)
    return alerts.select("line_no", "sensor_id", "ts_s", F.col("prev_temperature").alias("prev_temp"),
                         F.col("temperature").alias("temp"))


TEMPERATURE_JUMP_ALERT_SQL = f"""
WITH r AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_s, line_no) AS prev_temp
           FROM {READINGS_SQL})
SELECT line_no, sensor_id, ts_s, prev_temp, temperature AS temp FROM r WHERE abs(temperature - prev_temp) > 10
"""


def temperature_rise_alert(spark: SparkSession, data_dir: str, hold_s: float = 10.0) -> DataFrame:
    """Sensors whose temperature rose and did not fall again within 10 seconds."""
    return monitoring.rise_alerts(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                  "temperature", hour_bucket(), hold_s)


def mean_deviation_alert(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Readings more than 5 degrees away from the mean of the sensor's earlier readings."""
    alerts = monitoring.mean_deviation_alerts(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                              "temperature", hour_bucket(), threshold)
    return alerts.select("line_no", "sensor_id", "ts_s", "temperature", "prior_mean", "label")


MEAN_DEVIATION_ALERT_SQL = f"""
WITH r AS (SELECT *, avg(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_s, line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean
           FROM {READINGS_SQL}),
l AS (SELECT *, CASE WHEN temperature > prior_mean + 5 THEN 'high' WHEN temperature < prior_mean - 5 THEN 'low' END AS label
      FROM r WHERE prior_mean IS NOT NULL)
SELECT line_no, sensor_id, ts_s, temperature, prior_mean, label FROM l WHERE label IS NOT NULL
"""


def sensor_daily_average(spark: SparkSession, data_dir: str, offset_s: int = 8 * 3600) -> DataFrame:
    """Mean temperature per sensor per local calendar day (UTC+8)."""
    readings = sensor_readings(spark, data_dir)
    day = F.date_from_unix_date(F.floor((F.col("ts_s") + F.lit(offset_s)) / 86400).cast("int"))
    return (readings.groupBy("sensor_id", day.alias("day"))
                    .agg(F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("readings")))


SENSOR_DAILY_AVERAGE_SQL = f"""
SELECT sensor_id, CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(temperature) AS avg_temp, count(*) AS readings
FROM {READINGS_SQL} GROUP BY 1, 2
"""


def _timed_readings(spark, data_dir):
    return sensor_readings(spark, data_dir).withColumn("event_time", event_time("ts_s"))


def sensor_window_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum and minimum temperature per sensor in 10-second tumbling windows."""
    return tumbling_window_agg(_timed_readings(spark, data_dir), "event_time", 10, ["sensor_id"], [
        F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp"),
        F.count(F.lit(1)).alias("readings"), F.max("ts_s").alias("last_ts"),
    ]).select("sensor_id", "window_start", "window_end", "max_temp", "min_temp", "readings", "last_ts")


SENSOR_WINDOW_EXTREMES_SQL = f"""
SELECT sensor_id, make_timestamp((ts_s - ts_s % 10) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 10 + 10) * 1000000) AS window_end,
       max(temperature) AS max_temp, min(temperature) AS min_temp, count(*) AS readings, max(ts_s) AS last_ts
FROM {READINGS_SQL} GROUP BY 1, 2, 3
"""


def sensor_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-wise sums per sensor in 10-second tumbling windows, with the true last time."""
    return tumbling_window_agg(_timed_readings(spark, data_dir), "event_time", 10, ["sensor_id"], [
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum"), F.max("ts_s").alias("last_ts"),
    ]).select("sensor_id", "window_start", "window_end", "readings", "temp_sum", "last_ts")


SENSOR_WINDOW_SUMS_SQL = f"""
SELECT sensor_id, make_timestamp((ts_s - ts_s % 10) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 10 + 10) * 1000000) AS window_end,
       count(*) AS readings, sum(temperature) AS temp_sum, max(ts_s) AS last_ts
FROM {READINGS_SQL} GROUP BY 1, 2, 3
"""


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of temperature per sensor per UTC day."""
    return tumbling_window_agg(_timed_readings(spark, data_dir), "event_time", 86400, ["sensor_id"], [
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum"),
    ]).select("sensor_id", "window_start", "window_end", "readings", "temp_sum",
              (F.col("temp_sum") / F.col("readings")).alias("temp_avg"))


SENSOR_DAILY_STATS_SQL = f"""
SELECT sensor_id, make_timestamp((ts_s - ts_s % 86400) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 86400 + 86400) * 1000000) AS window_end,
       count(*) AS readings, sum(temperature) AS temp_sum, sum(temperature) / count(*) AS temp_avg
FROM {READINGS_SQL} GROUP BY 1, 2, 3
"""


def sensor_moving_average(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Per reading, count and mean over it and up to two readings before it."""
    avg = monitoring.moving_average(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                    "temperature", hour_bucket(), preceding)
    return avg.select("line_no", "sensor_id", "ts_s", F.col("n_rows").cast("int"),
                      F.col("avg_temperature").alias("avg_temp"))


SENSOR_MOVING_AVERAGE_SQL = f"""
SELECT line_no, sensor_id, ts_s,
       CAST(count(*) OVER w AS INTEGER) AS n_rows, avg(temperature) OVER w AS avg_temp
FROM {READINGS_SQL}
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_s, line_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sensor_count_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every second reading of a sensor, the maximum over its last ten readings."""
    out = monitoring.count_window_max(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                      "temperature", hour_bucket(), size=10, every=2)
    return out.select("sensor_id", "reading_no", "readings", F.col("max_temperature").alias("max_temp"),
                      F.col("line_no").alias("last_line_no"))


SENSOR_COUNT_WINDOW_MAX_SQL = f"""
WITH r AS (SELECT sensor_id, line_no, row_number() OVER w AS reading_no,
                  max(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS max_temp
           FROM {READINGS_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_s, line_no))
SELECT sensor_id, reading_no, CAST(least(reading_no, 10) AS INTEGER) AS readings, max_temp, line_no AS last_line_no
FROM r WHERE reading_no % 2 = 0
"""


def sensor_pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each complete consecutive pair of readings (1-2, 3-4, ...) per sensor."""
    readings = sensor_readings(spark, data_dir)
    numbered = with_running_totals(readings, ["sensor_id"], reading_order(), hour_bucket(), count_col="n",
                                   keep_cluster=True)
    # Same keys and buckets: the previous-row step reuses the clustering of the running count.
    prev = with_previous(numbered, ["sensor_id"], reading_order(), None, ["temperature"], k=1)
    return (prev.where(F.pmod(F.col("n"), F.lit(2)) == 0)
                .select("sensor_id", (F.col("n") / 2).cast("long").alias("pair_no"),
                        ((F.col("prev1_temperature") + F.col("temperature")) / 2).alias("avg_temp")))


SENSOR_PAIR_AVERAGE_SQL = f"""
WITH r AS (SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_s, line_no) AS n
           FROM {READINGS_SQL})
SELECT sensor_id, (n + 1) // 2 AS pair_no, avg(temperature) AS avg_temp FROM r
GROUP BY sensor_id, (n + 1) // 2 HAVING count(*) = 2
"""


def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and sum of temperature per sensor on every reading."""
    out = with_running_totals(sensor_readings(spark, data_dir), ["sensor_id"], reading_order(), hour_bucket(),
                              {"running_sum": F.col("temperature")})
    return out.select("line_no", "sensor_id", "running_count", "running_sum")


SENSOR_RUNNING_SUM_SQL = f"""
SELECT line_no, sensor_id, count(*) OVER w AS running_count, sum(temperature) OVER w AS running_sum
FROM {READINGS_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_s, line_no ROWS UNBOUNDED PRECEDING)
"""


def sensor_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling reduce per sensor: time advances one second per reading, value is the reading + 10."""
    prev = with_previous(sensor_readings(spark, data_dir), ["sensor_id"], reading_order(), hour_bucket(), ["line_no"], k=1, keep_cluster=True)
    # Only the sensor's first reading adds to this total, so it stays at that reading's time.
    started = F.when(F.col("prev1_line_no").isNull(), F.col("ts_s")).otherwise(F.lit(0))
    out = with_running_totals(prev, ["sensor_id"], reading_order(), None, {"first_ts": started}, count_col="n")
    first = F.col("n") == 1
    return out.select("line_no", "sensor_id", "n",
                      F.when(first, F.col("ts_s")).otherwise(F.col("first_ts") + F.col("n") - 1).alias("out_ts"),
                      F.when(first, F.col("temperature")).otherwise(F.col("temperature") + 10).alias("out_temp"))


SENSOR_RUNNING_REDUCE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_s, line_no) AS n,
                  min(ts_s) OVER (PARTITION BY sensor_id) AS first_ts FROM {READINGS_SQL})
SELECT line_no, sensor_id, n, CASE WHEN n = 1 THEN ts_s ELSE first_ts + n - 1 END AS out_ts,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS out_temp
FROM r
"""


def sensor_expiring_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sum plus reading on every reading; stored on times divisible by 10; expires after 5 s."""
    out = monitoring.expiring_sum(sensor_readings(spark, data_dir), "sensor_id", "ts_s", "line_no",
                                  "temperature", write_every=10, ttl=5)
    return out.select("line_no", "sensor_id", "ts_s", "total")


def sensor_periodic_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """At the end of each 10-second period with data, the sensor's maximum so far."""
    return monitoring.periodic_running_max(sensor_readings(spark, data_dir), "sensor_id", "ts_s",
                                           "temperature", period_s=10)


SENSOR_PERIODIC_RUNNING_MAX_SQL = f"""
WITH p AS (SELECT sensor_id, ts_s - ts_s % 10 + 10 AS e, max(temperature) AS m FROM {READINGS_SQL} GROUP BY 1, 2)
SELECT sensor_id, make_timestamp(e * 1000000) AS period_end,
       max(m) OVER (PARTITION BY sensor_id ORDER BY e ROWS UNBOUNDED PRECEDING) AS running_max
FROM p
"""


def temperature_route(spark: SparkSession, data_dir: str, high: float = 30.0, low: float = 20.0) -> DataFrame:
    """Route every reading into ``high`` (> 30), ``middle`` (20..30) or ``low`` (< 20)."""
    t = F.col("temperature")
    route = F.when(t > high, "high").when(t >= low, "middle").otherwise("low")
    return sensor_readings(spark, data_dir).select("line_no", "sensor_id", "ts_s", "temperature",
                                                    route.alias("route"))


TEMPERATURE_ROUTE_SQL = f"""
SELECT line_no, sensor_id, ts_s, temperature,
       CASE WHEN temperature > 30 THEN 'high' WHEN temperature >= 20 THEN 'middle' ELSE 'low' END AS route
FROM {READINGS_SQL}
"""


def sensor_tag_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag readings by ``ts_s mod 3`` (0 is ``even``, 1 is ``odd``); drop untagged ones."""
    m = F.pmod(F.col("ts_s"), F.lit(3))
    tag = F.when(m == 0, "even").when(m == 1, "odd")
    return (sensor_readings(spark, data_dir).select("line_no", "sensor_id", "ts_s", tag.alias("tag"))
            .where(F.col("tag").isNotNull()))


SENSOR_TAG_ROUTE_SQL = f"""
SELECT line_no, sensor_id, ts_s, CASE WHEN ts_s % 3 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM {READINGS_SQL} WHERE ts_s % 3 IN (0, 1)
"""


def sensor_prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose sensor id starts with ``sensor_1`` (which includes ``sensor_10`` ...)."""
    return (sensor_readings(spark, data_dir).where(F.col("sensor_id").startswith(prefix))
            .select("line_no", "sensor_id", "ts_s", "temperature"))


SENSOR_PREFIX_FILTER_SQL = f"""
SELECT line_no, sensor_id, ts_s, temperature FROM {READINGS_SQL} WHERE starts_with(sensor_id, 'sensor_1')
"""


def sensor_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two highest readings per sensor; ties go to the earlier reading."""
    ranked = top_n(sensor_readings(spark, data_dir), ["sensor_id"],
                   [F.col("temperature").desc(), F.col("ts_s").asc(), F.col("line_no").asc()], 2)
    return ranked.select("sensor_id", "rank", "temperature", "line_no")


SENSOR_TOP2_SQL = f"""
WITH r AS (SELECT sensor_id, temperature, line_no,
                  CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, ts_s, line_no) AS INTEGER) AS rank
           FROM {READINGS_SQL})
SELECT sensor_id, rank, temperature, line_no FROM r WHERE rank <= 2
"""


def sensor_health_comap(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Warnings (with temperature) and healthy rows (without) merged into one stream."""
    readings = sensor_readings(spark, data_dir)
    warnings = (readings.where(F.col("temperature") > threshold)
                        .select("line_no", "sensor_id", "temperature", F.lit("warning").alias("status")))
    healthy = (readings.where(~(F.col("temperature") > threshold))
                       .select("line_no", "sensor_id", F.lit("healthy").alias("status")))
    return warnings.unionByName(healthy, allowMissingColumns=True).select(
        "line_no", "sensor_id", "temperature", "status")


SENSOR_HEALTH_COMAP_SQL = f"""
SELECT line_no, sensor_id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM {READINGS_SQL}
"""


def readings_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings as ``sensor_id,ts_s,temperature-text`` lines."""
    r = sensor_readings(spark, data_dir)
    return r.select(F.concat_ws(",", "sensor_id", F.col("ts_s").cast("string"), "temp_text").alias("line"))


READINGS_TEXT_EXPORT_SQL = r"""
WITH s AS (SELECT line, string_split(line, ',') AS p FROM sensor_lines),
f AS (SELECT line, len(p) AS nf, regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a,
             regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS b, regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS c FROM s)
SELECT a || ',' || CAST(CAST(b AS BIGINT) AS VARCHAR) || ',' || c AS line FROM f
WHERE NOT regexp_full_match(line, '\s*') AND nf = 3 AND length(a) > 0 AND regexp_full_match(b, '[+-]?[0-9]+')
  AND TRY_CAST(b AS BIGINT) IS NOT NULL AND regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?')
"""


def raw_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw equipment feeds as one bag of lines, labelled with their source."""
    sensor = read_table(spark, data_dir, "sensor_lines").select(F.lit("sensor_lines").alias("source"), "line_no", "line")
    oil = read_table(spark, data_dir, "oil_lines").select(F.lit("oil_lines").alias("source"), "line_no", "line")
    return sensor.unionByName(oil)


RAW_FEED_UNION_SQL = """
SELECT 'sensor_lines' AS source, line_no, line FROM sensor_lines
UNION ALL SELECT 'oil_lines' AS source, line_no, line FROM oil_lines
"""
