"""Parsers that turn raw text lines and messages into typed rows.

Each parser keeps every input row and adds a status, so one pass feeds both
the typed output and the rejects output (``status`` / ``rejected`` columns);
nothing fails the job on bad input. All parsing is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \z, not $: $ also matches before a line end at the end of the text.
_INT_RE = r"^[+-]?[0-9]+\z"
_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_SPACE_ONLY_RE = r"^\s*$"


def _strip(c: Column) -> Column:
    """Remove surrounding white space (any ``\\s``, not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``SENSOR_ID, EPOCH_SECONDS, CELSIUS`` lines.

    Adds ``sensor_id``, ``ts_s``, ``temperature``, ``temp_text`` (the trimmed
    temperature text) and ``status``: ``blank`` for empty or white-space
    lines, ``ok`` for exactly three comma-separated fields with a non-empty
    id, a 64-bit integer time and a finite decimal temperature, otherwise
    ``rejected``. Non-ok rows carry nulls.
    """
    line = F.col(line_col)
    parts = F.split(line, ",", -1)
    sid, ts_txt, temp_txt = _strip(F.get(parts, 0)), _strip(F.get(parts, 1)), _strip(F.get(parts, 2))
    ts = F.when(ts_txt.rlike(_INT_RE), ts_txt.try_cast("bigint"))
    ok = ((F.size(parts) == 3) & (F.length(sid) > 0) & ts.isNotNull() & temp_txt.rlike(_DECIMAL_RE))
    status = (F.when(line.rlike(_SPACE_ONLY_RE), "blank")
               .when(F.coalesce(ok, F.lit(False)), "ok").otherwise("rejected"))
    return (lines.withColumn("status", status)
                 .withColumn("sensor_id", F.when(F.col("status") == "ok", sid))
                 .withColumn("ts_s", F.when(F.col("status") == "ok", ts))
                 .withColumn("temp_text", F.when(F.col("status") == "ok", temp_txt))
                 .withColumn("temperature", F.col("temp_text").try_cast("double")))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL [...]`` web log lines.

    Fields are split on every single space, empty fields kept. Valid lines
    have at least 7 fields, non-empty fields 0, 5 and 6, and a real calendar
    time in field 3 (read as UTC). Adds ``ip``, ``user_name``, ``event_time``,
    ``method``, ``url`` and ``rejected``; rejected rows carry nulls.
    """
    parts = F.split(F.col(line_col), " ", -1)
    when_txt = F.get(parts, 3)
    strict_time = when_txt.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed_time = F.try_to_timestamp(when_txt, F.lit("dd/MM/yyyy:HH:mm:ss"))
    valid = ((F.size(parts) >= 7) & (F.length(F.get(parts, 0)) > 0) & (F.length(F.get(parts, 5)) > 0)
             & (F.length(F.get(parts, 6)) > 0) & strict_time & parsed_time.isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    return (lines.withColumn("rejected", ~valid)
                 .withColumn("ip", F.when(valid, F.get(parts, 0)))
                 .withColumn("user_name", F.when(valid, F.get(parts, 1)))
                 .withColumn("event_time", F.when(valid, parsed_time))
                 .withColumn("method", F.when(valid, F.get(parts, 5)))
                 .withColumn("url", F.when(valid, F.get(parts, 6))))


def parse_metric_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``EQUIP_ID,yyyy-MM-dd HH:mm:ss,NAME:x,NAME:y,NAME:z`` sample lines.

    Adds ``status`` (``blank``, ``ok`` or ``rejected``), ``equip_id``, ``ts``
    and ``metrics``: an array of three (metric, value) structs for ok lines.
    A line is ok with exactly five comma-separated fields, a non-empty id, a
    real UTC time and three ``NAME:NUMBER`` fields with distinct non-empty
    names and finite decimal numbers.

    Every check is a plain scalar expression (no lambdas), so the whole parse
    stays in one generated-code stage.
    """
    line = F.col(line_col)
    parts = F.col("_parts")
    ts_txt = F.get(parts, 1)
    ts = F.when(ts_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                F.try_to_timestamp(ts_txt, F.lit("yyyy-MM-dd HH:mm:ss")))
    staged = lines.withColumn("_parts", F.split(line, ",", -1))
    names, numbers, oks = [], [], []
    for i in (2, 3, 4):
        field = F.get(parts, i)
        colon = F.instr(field, ":")
        names.append(F.substring_index(field, ":", 1).alias(f"_n{i}"))
        numbers.append(F.when(colon > 0, field.substr(colon + 1, F.length(field))).alias(f"_v{i}"))
    staged = staged.select("*", ts.alias("_ts"), *names, *numbers)
    for i in (2, 3, 4):
        n, v = F.col(f"_n{i}"), F.col(f"_v{i}")
        oks.append((F.length(n) > 0) & v.rlike(_DECIMAL_RE))
    distinct = (F.col("_n2") != F.col("_n3")) & (F.col("_n2") != F.col("_n4")) & (F.col("_n3") != F.col("_n4"))
    ok = ((F.size(parts) == 5) & (F.length(F.get(parts, 0)) > 0) & F.col("_ts").isNotNull()
          & oks[0] & oks[1] & oks[2] & distinct)
    status = (F.when(line.rlike(_SPACE_ONLY_RE), "blank")
               .when(F.coalesce(ok, F.lit(False)), "ok").otherwise("rejected"))
    metrics = F.array(*[F.struct(F.col(f"_n{i}").alias("metric"), F.col(f"_v{i}").try_cast("double").alias("value"))
                        for i in (2, 3, 4)])
    is_ok = F.col("status") == "ok"
    out = (staged.withColumn("status", status)
                 .withColumn("equip_id", F.when(is_ok, F.get(parts, 0)))
                 .withColumn("ts", F.when(is_ok, F.col("_ts")))
                 .withColumn("metrics", F.when(is_ok, metrics)))
    return out.drop("_parts", "_ts", *[f"_n{i}" for i in (2, 3, 4)], *[f"_v{i}" for i in (2, 3, 4)])


def parse_tuple_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse parenthesised tuple text: drop every ``(`` and ``)``, split on commas and keep
    the first three fields as text (quotes kept). Lines with fewer than three fields, not
    counting empty fields at the end, are rejected."""
    text = F.translate(F.col(line_col), "()", "")
    parts = F.split(text, ",", -1)
    # Splitting on a comma drops trailing empty fields, so "a,b," has two fields.
    ok = F.coalesce(F.size(F.split(F.regexp_replace(text, ",+$", ""), ",", -1)) >= 3, F.lit(False))
    return (lines.withColumn("rejected", ~ok)
                 .withColumn("f1", F.when(ok, F.get(parts, 0)))
                 .withColumn("f2", F.when(ok, F.get(parts, 1)))
                 .withColumn("f3", F.when(ok, F.get(parts, 2))))
