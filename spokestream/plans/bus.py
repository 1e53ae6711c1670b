"""Message-bus health: quarantine, redelivery, delays, gaps and envelope
checks, plus per-message snapshot summaries and the ingest of raw responses.

Records repeated at one (topic, partition, offset) are removed only after each
record has been narrowed to the few columns a query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestream.functions import jsonvalue as jv
from spokestream.functions.timefmt import utc_date_ms
from spokestream.operators import city, gbfs, series
from spokestream.operators.envelope import (RECORD_KEY, STATION_LIST_PATH, decode_records,
                                            layout_column, parse_messages, producer_poll_seconds,
                                            read_city_messages, topic_layouts)
from spokestream.session import materialize
from spokestream.sources import tables

LATE_AFTER_MS = 60_000
PAYLOAD_MARKER = '"payload": '


def parsed_records(spark, tables_dir) -> DataFrame:
    return parse_messages(decode_records(tables.bus_records(spark, tables_dir)))


def with_layouts(spark, tables_dir, parsed: DataFrame) -> DataFrame:
    layouts = topic_layouts(tables.feed_config(spark, tables_dir))
    return parsed.withColumn("layout", layout_column(F.col("topic"), layouts))


def _station_list(layout_col) -> "F.Column":
    """The station list of a record at its layout's path (city path for
    topics without a known layout)."""
    gbfs_arr = jv.station_array(F.col("msg"), STATION_LIST_PATH["gbfs_status"])
    city_arr = jv.station_array(F.col("msg"), STATION_LIST_PATH["citybikes"])
    return F.when(layout_col.isin("gbfs_status", "gbfs_information"), gbfs_arr).otherwise(city_arr)


def quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """First applicable reason a record cannot yield a station list, or NULL."""
    no_envelope = F.col("producer_id").isNull() | jv.field(F.col("msg"), "$.payload").isNull()
    has_list = F.when(F.col("layout").isin("gbfs_status", "gbfs_information"),
                      jv.field(F.col("msg"), STATION_LIST_PATH["gbfs_status"]))
    arr_type = jv.json_type(F.when(F.col("layout").isin("gbfs_status", "gbfs_information"),
                                   jv.field(F.col("msg"), STATION_LIST_PATH["gbfs_status"]))
                            .otherwise(jv.field(F.col("msg"), STATION_LIST_PATH["citybikes"])))
    reason = (F.when(F.col("is_tombstone"), "tombstone")
              .when(~F.col("is_json_object"), "not_json")
              .when(no_envelope, "no_envelope")
              .when(arr_type.isNull() | ~arr_type.startswith("ARRAY"), "no_stations"))
    return parsed.withColumn("reason", reason)


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record whose envelope or payload cannot yield a station list."""
    parsed = with_layouts(spark, tables_dir, parsed_records(spark, tables_dir))
    q = quarantine_reasons(parsed).where(F.col("reason").isNotNull())
    return q.select(*RECORD_KEY, "reason", "kafka_ts").dropDuplicates(RECORD_KEY)


def _message_ids(spark, tables_dir) -> DataFrame:
    p = parsed_records(spark, tables_dir)
    return (p.where(F.col("message_id").isNotNull())
            .select(*RECORD_KEY, "kafka_ts", "message_id").dropDuplicates(RECORD_KEY))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each message id, with the number of records carrying it."""
    ids = _message_ids(spark, tables_dir)
    order = F.struct("kafka_ts", "topic", "kafka_partition", "kafka_offset")
    agg = ids.groupBy("message_id").agg(F.min(order).alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("message_id", "f.topic", "f.kafka_partition", "f.kafka_offset", "f.kafka_ts", "copies")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages carried by two or more distinct records, with arrival spread."""
    ids = _message_ids(spark, tables_dir)
    agg = ids.groupBy("message_id").agg(
        F.min(F.struct("kafka_ts", "topic")).alias("f"), F.count(F.lit(1)).alias("copies"),
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
    return agg.where(F.col("copies") >= 2).select(
        "message_id", F.col("f.topic").alias("topic"), "copies", "first_ts", "last_ts",
        (F.unix_millis("last_ts") - F.unix_millis("first_ts")).alias("spread_ms"))


def record_delays(spark, tables_dir) -> DataFrame:
    p = parsed_records(spark, tables_dir).where(F.col("ingestion_time").isNotNull())
    d = p.select(*RECORD_KEY, "kafka_ts", "message_id", "ingestion_time",
                 (F.unix_millis("kafka_ts") - F.col("ingestion_time")).alias("delay_ms"))
    return d.dropDuplicates(RECORD_KEY)


def bus_delay_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, least, greatest and mean fetch-to-bus delay, and records over one minute late."""
    d = record_delays(spark, tables_dir)
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"), F.avg("delay_ms").alias("avg_delay_ms"),
        F.count_if(F.col("delay_ms") > LATE_AFTER_MS).cast("bigint").alias("late_records"))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached the bus more than a minute after they were fetched."""
    d = record_delays(spark, tables_dir).where(F.col("delay_ms") > LATE_AFTER_MS)
    return d.select(*RECORD_KEY, "message_id", "ingestion_time", "kafka_ts", "delay_ms")


def delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of the fetch-to-bus delay per topic."""
    d = record_delays(spark, tables_dir)
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], 20000)
    agg = d.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition."""
    bus = tables.bus_records(spark, tables_dir)
    offs = bus.select("topic", "kafka_partition", "kafka_offset").distinct()
    nb = series.neighbors(offs, ["topic", "kafka_partition"], "kafka_offset", [], bucket_seconds=1_000_000)
    gaps = nb.where(F.col("next_kafka_offset") - F.col("kafka_offset") > 1)
    return gaps.select("topic", "kafka_partition", (F.col("kafka_offset") + 1).alias("gap_start"),
                       (F.col("next_kafka_offset") - 1).alias("gap_end"),
                       (F.col("next_kafka_offset") - F.col("kafka_offset") - 1).alias("missing"))


def poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive fetches longer than three poll intervals."""
    p = parsed_records(spark, tables_dir)
    fetches = (p.where(F.col("is_json_object") & F.col("producer_id").isNotNull()
                       & F.col("ingestion_time").isNotNull())
               .select("producer_id", "ingestion_time").distinct())
    polls = producer_poll_seconds(tables.feed_config(spark, tables_dir))
    nb = series.neighbors(fetches, ["producer_id"], "ingestion_time", [], bucket_seconds=86_400_000)
    nb = nb.join(polls, "producer_id")
    gap = F.col("next_ingestion_time") - F.col("ingestion_time")
    return nb.where(gap > F.col("poll_seconds") * 3000).select(
        "producer_id", F.col("ingestion_time").alias("gap_start_ms"),
        F.col("next_ingestion_time").alias("gap_end_ms"), (gap / 1000.0).alias("gap_seconds"))


def size_header_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes whose declared size differs from the payload's byte length."""
    bus = tables.bus_records(spark, tables_dir).where(F.col("value").isNotNull())
    raw = F.col("value").cast("string")
    prefix_bytes = F.octet_length(F.substring_index(raw, PAYLOAD_MARKER, 1))
    actual = F.octet_length("value") - prefix_bytes - len(PAYLOAD_MARKER.encode()) - 1
    rows = parse_messages(decode_records(bus, "value")).select(
        *RECORD_KEY, F.instr(raw, PAYLOAD_MARKER).alias("at"), actual.alias("actual_size"), "declared_size")
    rows = rows.where((F.col("at") > 0) & F.col("declared_size").isNotNull() & (F.col("declared_size") != -1))
    return (rows.where(F.col("declared_size") != F.col("actual_size"))
            .select(*RECORD_KEY, "declared_size", F.col("actual_size").cast("bigint").alias("actual_size"))
            .dropDuplicates(RECORD_KEY))


def fetch_outcomes_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and HTTP status: responses, empty bodies, missing or wrong Content-Length, and share."""
    r = tables.feed_responses(spark, tables_dir)
    agg = r.groupBy("producer_id", "status_code").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("body") == "").cast("bigint").alias("empty_bodies"),
        F.count_if(F.col("content_length").isNull()).cast("bigint").alias("missing_length"),
        F.count_if(F.col("content_length").isNotNull()
                   & (F.col("content_length") != F.octet_length("body"))).cast("bigint").alias("wrong_length"))
    # one row per producer and status code: small by construction
    w = Window.partitionBy("producer_id")
    return agg.withColumn("share", F.col("responses") / F.sum("responses").over(w))


def _city_checked_narrow(spark, tables_dir) -> DataFrame:
    msgs = read_city_messages(spark, tables.bus_records(spark, tables_dir),
                              tables.feed_config(spark, tables_dir))
    checked = city.check_elements(city.explode_station_lists(msgs))
    return checked.select(*RECORD_KEY, "element_index", "kafka_ts", "ingestion_time",
                          "is_json_object", "producer_id", "has_list", "reason",
                          "bikes_available", "docks_available", "is_renting", "station_id")


def snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city snapshot message: valid and rejected stations and totals."""
    c = _city_checked_narrow(spark, tables_dir).where(F.col("has_list")).dropDuplicates(city.ELEMENT_KEY)
    valid = F.col("reason").isNull()
    agg = c.groupBy(*RECORD_KEY).agg(
        F.first("ingestion_time").alias("snapshot_ms"),
        F.count_if(valid).cast("bigint").alias("valid_stations"),
        F.count_if(F.col("reason").isin(*city.ELEMENT_REASONS)).cast("bigint").alias("rejected_elements"),
        F.coalesce(F.sum(F.when(valid, F.col("bikes_available").cast("bigint"))), F.lit(0)).cast("bigint").alias("total_bikes"),
        F.coalesce(F.sum(F.when(valid, F.col("docks_available").cast("bigint"))), F.lit(0)).cast("bigint").alias("total_docks"),
        F.count_if(valid & F.col("is_renting")).cast("bigint").alias("renting_stations"))
    return agg


def network_utilization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, over a network's snapshots, of the share of its docks that hold bikes."""
    s = snapshot_totals(spark, tables_dir)
    s = s.where((F.col("total_bikes") + F.col("total_docks") > 0) & F.col("snapshot_ms").isNotNull())
    util = F.col("total_bikes") / (F.col("total_bikes") + F.col("total_docks"))
    return (s.withColumn("day", utc_date_ms(F.col("snapshot_ms")))
            .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("snapshots"),
                                         F.avg(util).alias("avg_utilization")))


def network_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, validity, coverage, availability and lateness per feed."""
    c = _city_checked_narrow(spark, tables_dir)
    c = c.where(F.col("is_json_object") & F.col("producer_id").isNotNull()
                & F.col("ingestion_time").isNotNull())
    c = materialize(c.withColumn("day", utc_date_ms(F.col("ingestion_time"))))
    records = (c.select(*RECORD_KEY, "day",
                        (F.unix_millis("kafka_ts") - F.col("ingestion_time") > LATE_AFTER_MS).alias("late"))
               .dropDuplicates(RECORD_KEY))
    m = records.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"),
                                            F.count_if("late").cast("bigint").alias("late_messages"))
    e = c.dropDuplicates(city.ELEMENT_KEY)
    valid = F.col("reason").isNull()
    a = e.groupBy("topic", "day").agg(
        F.count_if(valid).cast("bigint").alias("valid_rows"),
        F.count_if(F.col("reason").isin(*city.ELEMENT_REASONS)).cast("bigint").alias("rejected_elements"),
        F.count_distinct(F.when(valid, F.col("station_id"))).alias("distinct_stations"),
        F.avg(F.when(valid, F.col("bikes_available"))).alias("avg_bikes"))
    return m.join(a, ["topic", "day"], "left").select(
        "topic", "day", "messages", F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        F.coalesce("rejected_elements", F.lit(0)).alias("rejected_elements"),
        F.coalesce("distinct_stations", F.lit(0)).alias("distinct_stations"), "avg_bikes", "late_messages")


def reject_rates_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject counts and rates per feed and reason, against the feed's valid plus rejected elements."""
    c = _city_checked_narrow(spark, tables_dir).dropDuplicates(city.ELEMENT_KEY)
    is_element = F.col("reason").isNull() | F.col("reason").isin(*city.ELEMENT_REASONS)
    totals = c.groupBy("topic").agg(F.count_if(is_element).cast("bigint").alias("elements"))
    rej = (c.where(F.col("reason").isNotNull() & (F.col("reason") != city.EMPTY_LIST))
           .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejects")))
    j = rej.join(totals, "topic", "left")
    return j.select("topic", "reason", "rejects", "elements",
                    F.when(F.col("elements") > 0, F.col("rejects") / F.col("elements")).alias("rate"))


def element_key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sets of element keys each feed sends, and when."""
    parsed = with_layouts(spark, tables_dir, parsed_records(spark, tables_dir))
    ok = parsed.where(F.col("is_json_object"))
    el = ok.select(*RECORD_KEY, "kafka_ts", F.posexplode(_station_list(F.col("layout"))).alias("element_index", "el"))
    keys = F.try_variant_get(F.col("el"), "$", "map<string,variant>")
    el = el.select(*RECORD_KEY, "element_index", "kafka_ts",
                   F.array_sort(F.map_keys(keys)).alias("key_set")).where(F.col("key_set").isNotNull())
    el = el.dropDuplicates(RECORD_KEY + ["element_index"])
    return el.groupBy("topic", "key_set").agg(F.count(F.lit(1)).alias("elements"),
                                              F.min("kafka_ts").alias("first_seen"),
                                              F.max("kafka_ts").alias("last_seen"))


def duplicate_ids_across_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids used by more than one feed."""
    from spokestream.plans import enrichment
    c = _city_checked_narrow(spark, tables_dir).where(F.col("reason").isNull())
    s = enrichment.routed_status_rows(spark, tables_dir)
    ids = (c.select("station_id", "topic").unionByName(s.select("station_id", "topic"))
           .where(F.col("station_id").isNotNull()).distinct())
    agg = ids.groupBy("station_id").agg(F.array_sort(F.collect_list("topic")).alias("topics"))
    return agg.select("station_id", "topics", F.size("topics").alias("topic_count")).where(
        F.col("topic_count") >= 2)


# Expected results as DuckDB SQL over the same tables, used as tests of the
# queries above.
FETCH_OUTCOMES_BY_PRODUCER_SQL = """
SELECT producer_id, status_code, count(*) AS responses,
       CAST(count(*) FILTER (WHERE body = '') AS BIGINT) AS empty_bodies,
       CAST(count(*) FILTER (WHERE content_length IS NULL) AS BIGINT) AS missing_length,
       CAST(count(*) FILTER (WHERE content_length IS NOT NULL
                             AND content_length <> strlen(body)) AS BIGINT) AS wrong_length,
       count(*) / sum(count(*)) OVER (PARTITION BY producer_id) AS share
FROM feed_responses GROUP BY producer_id, status_code
"""

OFFSET_GAPS_SQL = """
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - kafka_offset - 1 AS missing
FROM (SELECT topic, kafka_partition, kafka_offset,
             lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt
      FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM bus_records))
WHERE nxt - kafka_offset > 1
"""

# Each bus record once, with its value as text.  A value that is not valid
# UTF-8 is repaired on its hex form: every well-formed UTF-8 sequence is kept
# and every other byte becomes U+FFFD (EF BF BD), as the query's decoding does.
BUS_TEXT_CTE = r"""
rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
         topic, kafka_partition, kafka_offset, kafka_ts, value,
         coalesce(try(decode(value)), decode(unhex(replace(
           replace(replace(',' || regexp_replace(hex(value),
             '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E[0-9A-F](?:[89AB][0-9A-F]){2}|F[0-4](?:[89AB][0-9A-F]){3})|[89A-F][0-9A-F]',
             '\1,', 'g'), ',,', ',EFBFBD,'), ',,', ',EFBFBD,'), ',', '')))) AS txt
  FROM bus_records),
env AS (
  SELECT *, coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false) AS is_obj FROM rec),
meta AS (
  SELECT *,
         CASE WHEN is_obj THEN try(json_extract_string(txt, '$.metadata.producer_id')) END AS producer_id,
         CASE WHEN is_obj THEN try(json_extract_string(txt, '$.metadata.message_id')) END AS message_id,
         CASE WHEN is_obj THEN TRY_CAST(try(json_extract(txt, '$.metadata.ingestion_time')) AS BIGINT) END AS ingestion_time
  FROM env)
"""

BUS_DELAY_BY_TOPIC_SQL = "WITH " + BUS_TEXT_CTE + """,
d AS (SELECT topic, epoch_ms(kafka_ts) - ingestion_time AS delay_ms FROM meta WHERE ingestion_time IS NOT NULL)
SELECT topic, count(*) AS records, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
       avg(delay_ms) AS avg_delay_ms, CAST(count(*) FILTER (WHERE delay_ms > 60000) AS BIGINT) AS late_records
FROM d GROUP BY topic
"""

LATE_MESSAGES_SQL = "WITH " + BUS_TEXT_CTE + """
SELECT topic, kafka_partition, kafka_offset, message_id, ingestion_time, timezone('UTC', kafka_ts) AS kafka_ts,
       epoch_ms(kafka_ts) - ingestion_time AS delay_ms
FROM meta WHERE ingestion_time IS NOT NULL AND epoch_ms(kafka_ts) - ingestion_time > 60000
"""

REDELIVERED_MESSAGES_SQL = "WITH " + BUS_TEXT_CTE + """
SELECT message_id, arg_min(topic, (kafka_ts, topic)) AS topic, count(*) AS copies,
       timezone('UTC', min(kafka_ts)) AS first_ts, timezone('UTC', max(kafka_ts)) AS last_ts,
       epoch_ms(max(kafka_ts)) - epoch_ms(min(kafka_ts)) AS spread_ms
FROM meta WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) >= 2
"""

FIRST_DELIVERY_SQL = "WITH " + BUS_TEXT_CTE + """
SELECT message_id,
       arg_min(topic, (kafka_ts, topic, kafka_partition, kafka_offset)) AS topic,
       arg_min(kafka_partition, (kafka_ts, topic, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, topic, kafka_partition, kafka_offset)) AS kafka_offset,
       timezone('UTC', min(kafka_ts)) AS kafka_ts, count(*) AS copies
FROM meta WHERE message_id IS NOT NULL GROUP BY message_id
"""

QUARANTINED_MESSAGES_SQL = "WITH " + BUS_TEXT_CTE + """,
lay AS (SELECT DISTINCT topic, layout FROM feed_config),
q AS (
  SELECT m.topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN NOT is_obj THEN 'not_json'
              WHEN producer_id IS NULL OR try(json_extract(txt, '$.payload')) IS NULL THEN 'no_envelope'
              WHEN coalesce(try(json_type(txt, CASE WHEN l.layout IN ('gbfs_status', 'gbfs_information')
                                                THEN '$.payload.data.stations'
                                                ELSE '$.payload.network.stations' END)), '') <> 'ARRAY'
                   THEN 'no_stations' END AS reason
  FROM meta m LEFT JOIN lay l ON m.topic = l.topic)
SELECT topic, kafka_partition, kafka_offset, reason, timezone('UTC', kafka_ts) AS kafka_ts FROM q WHERE reason IS NOT NULL
"""

POLL_GAPS_SQL = "WITH " + BUS_TEXT_CTE + """,
f AS (SELECT DISTINCT producer_id, ingestion_time FROM meta
      WHERE is_obj AND producer_id IS NOT NULL AND ingestion_time IS NOT NULL),
n AS (SELECT producer_id, ingestion_time,
             lead(ingestion_time) OVER (PARTITION BY producer_id ORDER BY ingestion_time) AS nxt FROM f)
SELECT n.producer_id, ingestion_time AS gap_start_ms, nxt AS gap_end_ms, (nxt - ingestion_time) / 1000.0 AS gap_seconds
FROM n JOIN (SELECT DISTINCT producer_id, poll_seconds FROM feed_config) c ON n.producer_id = c.producer_id
WHERE nxt - ingestion_time > 3 * c.poll_seconds * 1000
"""


def _city_sql(body: str) -> str:
    from spokestream.plans.stations import city_sql
    return city_sql(body)


# Per-record outcome counts over the city elements (see CITY_ELEMENTS_CTE).
SNAPSHOT_TOTALS_SQL = _city_sql("""
, per AS (SELECT topic, kafka_partition, kafka_offset,
                 count(*) FILTER (WHERE reason IS NULL) AS valid_stations,
                 count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_elements
          FROM checked GROUP BY ALL),
sums AS (SELECT topic, kafka_partition, kafka_offset, sum(bikes_available) AS total_bikes,
                sum(docks_available) AS total_docks, count(*) FILTER (WHERE is_renting) AS renting_stations
         FROM valid GROUP BY ALL)
SELECT l.topic, l.kafka_partition, l.kafka_offset, l.ingestion_time AS snapshot_ms,
       CAST(coalesce(valid_stations, 0) AS BIGINT) AS valid_stations,
       CAST(coalesce(rejected_elements, 0) AS BIGINT) AS rejected_elements,
       CAST(coalesce(total_bikes, 0) AS BIGINT) AS total_bikes,
       CAST(coalesce(total_docks, 0) AS BIGINT) AS total_docks,
       CAST(coalesce(renting_stations, 0) AS BIGINT) AS renting_stations
FROM lists l LEFT JOIN per USING (topic, kafka_partition, kafka_offset)
LEFT JOIN sums USING (topic, kafka_partition, kafka_offset)
WHERE l.els IS NOT NULL
""")

NETWORK_UTILIZATION_DAILY_SQL = SNAPSHOT_TOTALS_SQL.replace("\nSELECT l.topic", "\n, snap AS (SELECT l.topic", 1) + """)
SELECT topic, CAST(make_timestamp(CAST(floor(snapshot_ms / 86400000) AS BIGINT) * 86400 * 1000000) AS DATE) AS day,
       count(*) AS snapshots, avg(total_bikes / (total_bikes + total_docks)) AS avg_utilization
FROM snap WHERE total_bikes + total_docks > 0 AND snapshot_ms IS NOT NULL GROUP BY ALL
"""

REJECT_RATES_BY_TOPIC_SQL = _city_sql("""
, rej AS (SELECT topic, reason FROM checked WHERE reason IS NOT NULL
          UNION ALL SELECT topic, 'envelope' FROM lists WHERE els IS NULL),
tot AS (SELECT topic, count(*) AS elements FROM checked GROUP BY topic),
r AS (SELECT topic, reason, count(*) AS rejects FROM rej GROUP BY ALL)
SELECT r.topic, reason, rejects, coalesce(elements, 0) AS elements,
       CASE WHEN coalesce(elements, 0) > 0 THEN rejects / elements END AS rate
FROM r LEFT JOIN tot ON r.topic = tot.topic
""")

NETWORK_DAILY_REPORT_SQL = _city_sql("""
, recs AS (SELECT topic, kafka_partition, kafka_offset, kafka_ts, ingestion_time,
                  CAST(make_timestamp(CAST(floor(ingestion_time / 86400000) AS BIGINT) * 86400 * 1000000) AS DATE) AS day
           FROM msg WHERE is_obj AND producer_id IS NOT NULL AND ingestion_time IS NOT NULL),
m AS (SELECT topic, day, count(*) AS messages,
             CAST(count(*) FILTER (WHERE epoch_ms(kafka_ts) - ingestion_time > 60000) AS BIGINT) AS late_messages
      FROM recs GROUP BY ALL),
e AS (SELECT r.topic, r.day, count(*) FILTER (WHERE c.reason IS NULL) AS valid_rows,
             count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected_elements
      FROM recs r JOIN checked c USING (topic, kafka_partition, kafka_offset) GROUP BY ALL),
v AS (SELECT r.topic, r.day, count(DISTINCT v.station_id) AS distinct_stations, avg(v.bikes_available) AS avg_bikes
      FROM recs r JOIN valid v USING (topic, kafka_partition, kafka_offset) GROUP BY ALL)
SELECT m.topic, m.day, messages, CAST(coalesce(valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(rejected_elements, 0) AS BIGINT) AS rejected_elements,
       CAST(coalesce(distinct_stations, 0) AS BIGINT) AS distinct_stations, avg_bikes, late_messages
FROM m LEFT JOIN e USING (topic, day) LEFT JOIN v USING (topic, day)
""")

SIZE_HEADER_MISMATCH_SQL = "WITH " + BUS_TEXT_CTE + """,
s AS (SELECT topic, kafka_partition, kafka_offset,
             CASE WHEN is_obj THEN TRY_CAST(try(json_extract(txt, '$.metadata.size')) AS BIGINT) END AS declared_size,
             instr(hex(value), hex(CAST('"payload": ' AS BLOB))) AS pos, octet_length(value) AS n
      FROM meta WHERE value IS NOT NULL)
SELECT topic, kafka_partition, kafka_offset, declared_size,
       CAST(n - (pos - 1) // 2 - 11 - 1 AS BIGINT) AS actual_size
FROM s WHERE pos > 0 AND (pos - 1) % 2 = 0 AND declared_size IS NOT NULL AND declared_size <> -1
  AND declared_size <> n - (pos - 1) // 2 - 11 - 1
"""

ELEMENT_KEY_SETS_SQL = "WITH " + BUS_TEXT_CTE + """,
lay AS (SELECT DISTINCT topic, layout FROM feed_config),
l AS (SELECT m.*, coalesce(lay.layout IN ('gbfs_status', 'gbfs_information'), false) AS is_gbfs
      FROM meta m LEFT JOIN lay ON m.topic = lay.topic WHERE is_obj),
a AS (SELECT topic, kafka_ts, try(json_extract(txt, '$.payload.data.stations[*]')) AS els FROM l
      WHERE is_gbfs AND try(json_type(txt, '$.payload.data.stations')) = 'ARRAY'
      UNION ALL
      SELECT topic, kafka_ts, try(json_extract(txt, '$.payload.network.stations[*]')) AS els FROM l
      WHERE NOT is_gbfs AND try(json_type(txt, '$.payload.network.stations')) = 'ARRAY'),
e AS (SELECT topic, kafka_ts, unnest(els) AS el FROM a)
SELECT topic, list_sort(list_distinct(json_keys(el))) AS key_set, count(*) AS elements,
       timezone('UTC', min(kafka_ts)) AS first_seen, timezone('UTC', max(kafka_ts)) AS last_seen
FROM e WHERE json_type(el) = 'OBJECT' GROUP BY ALL
"""

RAW_ARCHIVE_SQL = "WITH " + BUS_TEXT_CTE + """
SELECT topic, txt AS raw_payload, strftime(timezone('UTC', now()), '%Y-%m-%d') AS date FROM rec
"""
