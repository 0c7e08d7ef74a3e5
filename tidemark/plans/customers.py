"""Jobs over customer profile messages and the enrichment rule and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import (
    asof_lookup,
    best_substring_rule,
    validity_ranges,
)
from tidemark.operators.late import running_max
from tidemark.operators.ordered import with_next_match, with_previous, with_running_totals
from tidemark.sinks.files import rolling_parts
from tidemark.sources.snapshots import read_rules_file, rule_map_snapshots
from tidemark.sources.tables import read_table
from tidemark.streaming.runners import table_snapshot

FIELDS = ("custId", "custInfo", "custPhone")
# Offsets in one bucket of a customer's messages.
MESSAGES = 1 << 16


# Up to and including the next number outside strings; the number is the second group.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_customer_messages(msgs: DataFrame) -> DataFrame:
    """Parse message payloads; valid payloads are exactly one JSON object.

    Adds ``status`` (``ok`` / ``rejected``), ``cust_id`` (null when missing or
    JSON null), ``cust_info``/``cust_phone`` (same rule), their texts
    ``*_text`` (``'null'`` for missing, objects and arrays) and ``cust_key`` =
    id, info and phone texts joined by ``|``. Numbers keep the text they have
    in the payload. Of a repeated field the last one counts.
    """
    payload = F.col("payload")
    # A parser stops after the first value. Text that follows it breaks at least one of these two wrappings.
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"k":'), payload, F.lit("}")), "map<string,map<string,string>>", STRICT_JSON)
    quoted = F.regexp_replace(payload, NEXT_NUMBER, '$1"$2"')
    typed = F.from_json(quoted, ", ".join(f"{name} variant" for name in FIELDS), STRICT_JSON)
    staged = msgs.withColumns({"_fields": F.get(listed, F.lit(0)), "_nested": F.try_element_at(nested, F.lit("k")), "_typed": typed})
    ok = F.col("_fields").isNotNull() & F.col("_nested").isNotNull()
    staged = staged.withColumn("status", F.when(ok, "ok").otherwise("rejected"))
    for name, out in zip(FIELDS, ("cust_id", "cust_info", "cust_phone")):
        field = F.col(f"_typed.{name}")
        scalar = F.when(F.schema_of_variant(field).isin("STRING", "BOOLEAN"), F.try_variant_get(field, "$", "string"))
        there = F.try_element_at("_fields", F.lit(name)).isNotNull()
        staged = (staged.withColumn(f"{out}_text", F.when(ok, F.coalesce(scalar, F.lit("null"))))
                        .withColumn(out, F.when(ok, F.coalesce(scalar, F.when(there, "null")))))
    key = F.concat_ws("|", F.col("cust_id_text"), F.col("cust_info_text"), F.col("cust_phone_text"))
    return staged.withColumn("cust_key", F.when(ok, key)).drop("_fields", "_nested", "_typed")


def customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_customer_messages(read_table(spark, data_dir, "customer_msgs"))


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_messages(spark, data_dir).where(F.col("status") == "ok")


def customer_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its status, customer id and record key (``id|info|phone``)."""
    return customer_messages(spark, data_dir).select("msg_offset", "msg_ts", "status", "cust_id", "cust_key")


PARSED_MESSAGES_SQL = """
WITH m AS (SELECT msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts, payload,
                  coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM customer_msgs),
f AS (SELECT *, CASE WHEN ok THEN json_type(payload, '$.custId') END AS ti,
                CASE WHEN ok THEN json_type(payload, '$.custInfo') END AS tf,
                CASE WHEN ok THEN json_type(payload, '$.custPhone') END AS tp FROM m),
t AS (SELECT *,
        CASE WHEN ti = 'VARCHAR' THEN payload ->> '$.custId'
             WHEN ti IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(payload, '$.custId') AS VARCHAR) END AS id_v,
        CASE WHEN tf = 'VARCHAR' THEN payload ->> '$.custInfo'
             WHEN tf IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(payload, '$.custInfo') AS VARCHAR) END AS info_v,
        CASE WHEN tp = 'VARCHAR' THEN payload ->> '$.custPhone'
             WHEN tp IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(payload, '$.custPhone') AS VARCHAR) END AS phone_v
      FROM f)
SELECT msg_offset, msg_ts, payload, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN ok AND ti IS NOT NULL AND ti <> 'NULL' THEN coalesce(id_v, 'null') END AS cust_id,
       CASE WHEN ok AND tf IS NOT NULL AND tf <> 'NULL' THEN coalesce(info_v, 'null') END AS cust_info,
       CASE WHEN ok AND tp IS NOT NULL AND tp <> 'NULL' THEN coalesce(phone_v, 'null') END AS cust_phone,
       coalesce(info_v, 'null') AS info_text,
       CASE WHEN ok THEN coalesce(id_v, 'null') || '|' || coalesce(info_v, 'null') || '|' || coalesce(phone_v, 'null') END
         AS cust_key
FROM t
"""

CUSTOMER_JSON_INGEST_SQL = f"""
SELECT msg_offset, msg_ts, status, cust_id, cust_key FROM ({PARSED_MESSAGES_SQL})
"""

VALID_SQL = f"(SELECT * FROM ({PARSED_MESSAGES_SQL}) WHERE status = 'ok')"


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed customer table after upserting every message: latest profile per id."""
    recs = valid_records(spark, data_dir).where(F.col("cust_id").isNotNull())
    latest = recs.groupBy("cust_id").agg(
        F.max(F.struct("msg_offset", "cust_info", "cust_phone")).alias("_l"))
    return latest.select("cust_id", F.col("_l.cust_info").alias("cust_info"),
                         F.col("_l.cust_phone").alias("cust_phone"), F.col("_l.msg_offset").alias("msg_offset"))


CUSTOMER_PROFILE_UPSERT_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY msg_offset DESC) AS k
           FROM {VALID_SQL} WHERE cust_id IS NOT NULL)
SELECT cust_id, cust_info, cust_phone, msg_offset FROM v WHERE k = 1
"""


def profile_versions(messages: DataFrame) -> DataFrame:
    """Versions of each customer's profile in ``messages`` (cust_id, msg_offset, msg_ts, cust_info, cust_phone), in order of ``msg_offset``.

    A message starts a version if its profile differs from the one before it. Only those messages are numbered
    and get the time of the next one. ``msg_offset`` is that of the version's first message.
    """
    order, profile = [F.col("msg_offset")], ["cust_info", "cust_phone"]
    seen = with_previous(messages, ["cust_id"], order, F.floor(F.col("msg_offset") / MESSAGES), ["msg_offset", *profile], k=1, keep_cluster=True)
    same = F.col("prev1_msg_offset").isNotNull()
    for c in profile:
        same = same & F.col(c).eqNullSafe(F.col(f"prev1_{c}"))
    numbered = with_running_totals(seen.where(~same), ["cust_id"], order, None, count_col="version", keep_cluster=True)
    ended = with_next_match(numbered, ["cust_id"], order, None, F.lit(True), ["msg_ts"], out_col="_next")
    return ended.select("cust_id", F.col("version").cast("int").alias("version"), *profile, F.col("msg_ts").alias("valid_from"),
                        F.col("_next.msg_ts").alias("valid_to"), "msg_offset")


def profile_messages(messages: DataFrame) -> DataFrame:
    """Valid messages that name their customer, from parsed ones."""
    return messages.where((F.col("status") == "ok") & F.col("cust_id").isNotNull()).select("cust_id", "msg_offset", "msg_ts", "cust_info", "cust_phone")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's profile with the period in which it was current."""
    return profile_versions(profile_messages(customer_messages(spark, data_dir))).drop("msg_offset")


CUSTOMER_HISTORY_SQL = f"""
WITH v AS (SELECT *, lag(msg_offset) OVER w AS o1, lag(cust_info) OVER w AS i1, lag(cust_phone) OVER w AS p1
           FROM {VALID_SQL} WHERE cust_id IS NOT NULL WINDOW w AS (PARTITION BY cust_id ORDER BY msg_offset)),
c AS (SELECT * FROM v WHERE o1 IS NULL OR cust_info IS DISTINCT FROM i1 OR cust_phone IS DISTINCT FROM p1)
SELECT cust_id, CAST(row_number() OVER w AS INTEGER) AS version, cust_info, cust_phone, msg_ts AS valid_from, lead(msg_ts) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY cust_id ORDER BY msg_offset)
"""


def customer_count_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer message counts as JSON documents keyed by customer id."""
    recs = valid_records(spark, data_dir).where(F.col("cust_id").isNotNull())
    counts = recs.groupBy("cust_id").agg(F.count(F.lit(1)).alias("cnt"))
    doc = F.to_json(F.struct(F.col("cust_id").alias("custId"), F.col("cnt")))
    return counts.select(F.col("cust_id").alias("doc_id"), "cnt", doc.alias("doc"))


CUSTOMER_COUNT_DOCS_SQL = f"""
WITH c AS (SELECT cust_id, count(*) AS cnt FROM {VALID_SQL} WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT cust_id AS doc_id, cnt, '{{"custId":' || to_json(cust_id) || ',"cnt":' || cnt || '}}' AS doc FROM c
"""


def customer_topic_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as output-topic records keyed by customer id, payload unchanged."""
    recs = valid_records(spark, data_dir)
    return recs.select("msg_offset", F.col("cust_id").alias("key"), F.col("payload").alias("value"))


CUSTOMER_TOPIC_FORWARD_SQL = f"""
SELECT msg_offset, cust_id AS key, payload AS value FROM {VALID_SQL}
"""


def message_time_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message with the ``dt/hour/minute`` folder of its arrival time (UTC)."""
    msgs = read_table(spark, data_dir, "customer_msgs")
    return msgs.select("msg_offset", F.date_format("msg_ts", "yyyy-MM-dd").alias("dt"),
                       F.date_format("msg_ts", "HH").alias("hour"), F.date_format("msg_ts", "mm").alias("minute"),
                       "payload")


MESSAGE_TIME_ARCHIVE_SQL = """
SELECT msg_offset, strftime(timezone('UTC', msg_ts), '%Y-%m-%d') AS dt, strftime(timezone('UTC', msg_ts), '%H') AS hour,
       strftime(timezone('UTC', msg_ts), '%M') AS minute, payload
FROM customer_msgs
"""


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule versions with validity ranges; withdrawn versions (null service type) removed
    after they have closed the previous version."""
    ranged = validity_ranges(read_table(spark, data_dir, "rule_versions"), ["rule_key"], "valid_from")
    return ranged.where(F.col("service_type").isNotNull())


def _enrich(records: DataFrame, rules: DataFrame, time_col: str) -> DataFrame:
    best = best_substring_rule(records, rules, "msg_offset", "cust_key", "rule_key", time_col,
                               [F.col("priority"), F.col("rule_key")], ["rule_key", "service_type"])
    return records.join(best, "msg_offset")


def timed_rule_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule_enrich`` with the records' ``msg_ts``."""
    recs = valid_records(spark, data_dir).select("msg_offset", "cust_key", "msg_ts")
    out = _enrich(recs, rule_table(spark, data_dir), "msg_ts")
    return out.select("msg_offset", "cust_key", "rule_key", "service_type", "msg_ts")


def rule_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record with the service type of the best rule in effect whose key occurs in
    the record key (smallest priority, then rule key); records without one are dropped."""
    return timed_rule_enrich(spark, data_dir).drop("msg_ts")


RULES_SQL = """
(SELECT *, make_timestamp(epoch_us(valid_from)) AS vf,
        make_timestamp(epoch_us(lead(valid_from) OVER (PARTITION BY rule_key ORDER BY valid_from))) AS vt
 FROM (SELECT DISTINCT ON (rule_key, valid_from) * FROM rule_versions))
"""

RULE_ENRICH_SQL = f"""
WITH r AS {RULES_SQL},
c AS (SELECT v.msg_offset, v.cust_key, r.rule_key, r.service_type, r.priority FROM {VALID_SQL} v JOIN r
      ON contains(v.cust_key, r.rule_key) AND v.msg_ts >= r.vf AND (r.vt IS NULL OR v.msg_ts < r.vt)
      WHERE r.service_type IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY msg_offset ORDER BY priority, rule_key) AS k FROM c)
SELECT msg_offset, cust_key, rule_key, service_type FROM b WHERE k = 1
"""


def timed_deferred_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """``deferred_enrich`` with ``enriched_at``, the time whose rules count for a record."""
    versions = read_table(spark, data_dir, "rule_versions")
    first_rule = versions.agg(F.min("valid_from").alias("_first"))
    recs = valid_records(spark, data_dir).select("msg_offset", "cust_key", "msg_ts")
    staged = (recs.join(F.broadcast(first_rule), how="left")
                  .withColumn("held", F.coalesce(F.col("msg_ts") < F.col("_first"), F.lit(False)))
                  .withColumn("_at", F.when(F.col("held"), F.col("_first")).otherwise(F.col("msg_ts"))))
    out = _enrich(staged, rule_table(spark, data_dir), "_at")
    return out.select("msg_offset", "cust_key", "rule_key", "service_type", "held", F.col("_at").alias("enriched_at"))


def deferred_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule enrichment where records arriving before any rule are held and evaluated
    against the rules in effect when the first rule arrives."""
    return timed_deferred_enrich(spark, data_dir).drop("enriched_at")


DEFERRED_ENRICH_SQL = f"""
WITH r AS {RULES_SQL},
f AS (SELECT min(vf) AS first_vf FROM r),
v AS (SELECT v.*, v.msg_ts < f.first_vf AS held, CASE WHEN v.msg_ts < f.first_vf THEN f.first_vf ELSE v.msg_ts END AS at
      FROM {VALID_SQL} v, f),
c AS (SELECT v.msg_offset, v.cust_key, r.rule_key, r.service_type, r.priority, v.held FROM v JOIN r
      ON contains(v.cust_key, r.rule_key) AND v.at >= r.vf AND (r.vt IS NULL OR v.at < r.vt)
      WHERE r.service_type IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY msg_offset ORDER BY priority, rule_key) AS k FROM c)
SELECT msg_offset, cust_key, rule_key, service_type, held FROM b WHERE k = 1
"""


def tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's current dimension value for the exact key before the first ``;`` of its info."""
    recs = (valid_records(spark, data_dir).where(F.col("cust_info_text") != "null")
            .select("msg_offset", "msg_ts", F.substring_index("cust_info_text", ";", 1).alias("lookup_key")))
    dim = validity_ranges(read_table(spark, data_dir, "rule_versions"), ["rule_key"], "valid_from")
    joined = asof_lookup(recs, dim, "msg_ts", F.col("lookup_key") == F.col("rule_key"))
    return joined.where(F.col("service_type").isNotNull()).select("msg_offset", "lookup_key", "service_type")


TIER_LOOKUP_SQL = f"""
WITH r AS {RULES_SQL},
v AS (SELECT msg_offset, msg_ts, split_part(info_text, ';', 1) AS lookup_key FROM {VALID_SQL} WHERE info_text <> 'null')
SELECT v.msg_offset, v.lookup_key, r.service_type FROM v JOIN r
  ON r.rule_key = v.lookup_key AND v.msg_ts >= r.vf AND (r.vt IS NULL OR v.msg_ts < r.vt)
WHERE r.service_type IS NOT NULL
"""


def control_gate(spark: SparkSession, data_dir: str, token: str = "open") -> DataFrame:
    """Messages that arrive while the control setting in effect contains ``open``, tagged with it."""
    switches = read_table(spark, data_dir, "control_switches").where(F.col("set_at").isNotNull())
    setting = F.struct("set_at", "switch_id", "control")
    both = (read_table(spark, data_dir, "customer_msgs").where(F.col("msg_ts").isNotNull())
            .select("msg_offset", F.unix_micros("msg_ts").alias("at"), F.lit(True).alias("is_msg"), F.lit(None).alias("setting"))
            .unionByName(switches.select(F.lit(None).alias("msg_offset"), F.unix_micros("set_at").alias("at"),
                                         F.lit(False).alias("is_msg"), setting.alias("setting"))))
    # The setting in effect is the latest one so far, so a running maximum carries it to the messages.
    tagged = running_max(both, F.col("setting"), F.col("at"), 60_000_000, "current", inclusive=True)
    return (tagged.where(F.col("is_msg") & F.col("current.control").contains(token))
                  .select("msg_offset", "current.switch_id", "current.control"))


CONTROL_GATE_SQL = """
WITH s AS (SELECT switch_id, control, set_at AS vf,
                  lead(set_at) OVER (ORDER BY set_at, switch_id) AS vt FROM control_switches)
SELECT m.msg_offset, s.switch_id, s.control FROM customer_msgs m JOIN s
  ON m.msg_ts >= s.vf AND (s.vt IS NULL OR m.msg_ts < s.vt)
WHERE contains(s.control, 'open')
"""


def rolling_file_archive(spark: SparkSession, data_dir: str, max_part_bytes: int = 1 << 30,
                         roll_every_minutes: int = 3, check_interval_s: int = 60) -> DataFrame:
    """Every raw message with the minute folder and part file it is archived in.

    Folders are ``dt/hour/minute`` of the arrival time (UTC). A part file
    closes when it reaches ``max_part_bytes`` of UTF-8 text, and in minutes
    divisible by ``roll_every_minutes`` at every roll check. Write the result
    with ``tidemark.sinks.files.write_text_archive``; the live form is
    ``start_text_archive``, which also closes files at every checkpoint.
    """
    msgs = read_table(spark, data_dir, "customer_msgs")
    parted = rolling_parts(msgs, "msg_ts", "payload", "msg_offset", max_part_bytes, roll_every_minutes,
                           check_interval_s)
    return parted.select("msg_offset", "dt", "hour", "minute", "part", "payload")


def rule_snapshot(spark: SparkSession, data_dir: str, period_s: int = 60, rules_file: str | None = None,
                  first_load_from_file: bool = False) -> DataFrame:
    """The rule map shared with enrichment tasks, reloaded every ``period_s`` from the rule store.

    Reloads start at the first reload instant at or before the earliest
    customer message. While the store holds no rule, the map of
    ``rules_file`` (one JSON object) is used when given; otherwise the
    interval is reported as ``empty``. Output columns: ``loaded_at,
    replaced_at, source, rule_key, service_type, priority``.
    """
    first_msg = read_table(spark, data_dir, "customer_msgs").agg(F.min(F.unix_seconds("msg_ts"))).first()[0]
    versions = read_table(spark, data_dir, "rule_versions")
    start = None
    if first_msg is not None:
        start = F.timestamp_seconds(F.lit(first_msg // period_s * period_s))
    fallback = read_rules_file(spark, rules_file) if rules_file else None
    return rule_map_snapshots(versions, period_s, start, fallback, first_load_from_file)


def table_snapshot_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """One poll of the keyed customer table: every current profile row with the snapshot id.

    The live form, ``tidemark.streaming.runners.start_table_poll``, repeats
    this read every 10 seconds and writes each read as a new snapshot.
    """
    return table_snapshot(customer_profile_upsert(spark, data_dir), 0)


ROLLING_FILE_ARCHIVE_SQL = """
WITH m AS (SELECT msg_offset, payload, strftime(timezone('UTC', msg_ts), '%Y-%m-%d') AS dt,
                  strftime(timezone('UTC', msg_ts), '%H') AS hour, strftime(timezone('UTC', msg_ts), '%M') AS minute
           FROM customer_msgs),
b AS (SELECT *, coalesce(sum(strlen(payload) + 1) OVER (PARTITION BY dt, hour, minute ORDER BY msg_offset
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM m)
SELECT msg_offset, dt, hour, minute, CAST(floor(before / 1073741824) AS INTEGER) AS part, payload FROM b
"""
