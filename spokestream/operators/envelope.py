"""Decoding bus records and reading the metadata envelope.

Every message is decoded and parsed exactly once; the parsed VARIANT travels
with the record so envelope fields and station lists are read from it without
re-parsing.  The raw value is never shuffled: operators that need to remove
repeated records do so after projecting to narrow columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.functions import jsonvalue as jv

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

CITY_LAYOUTS = ("citybikes", "always_open")
GBFS_LAYOUTS = ("gbfs_status", "gbfs_information")

# Path of the station list inside the envelope for each feed layout.
STATION_LIST_PATH = {
    "citybikes": "$.payload.network.stations",
    "always_open": "$.payload.network.stations",
    "gbfs_status": "$.payload.data.stations",
    "gbfs_information": "$.payload.data.stations",
}


def topic_layouts(feed_config: DataFrame) -> dict[str, str]:
    """Topic -> layout from the feed configuration, which is the list of topics that a
    job subscribes to."""
    rows = feed_config.select("topic", "layout").distinct().collect()
    return {r["topic"]: r["layout"] for r in rows if r["topic"] is not None}


def producer_poll_seconds(feed_config: DataFrame) -> DataFrame:
    return feed_config.select("producer_id", "poll_seconds").dropDuplicates(["producer_id"])


def layout_column(topic: Column, layouts: dict[str, str]) -> Column:
    """Literal lookup of a topic's layout (NULL for unknown topics)."""
    if not layouts:
        return F.lit(None).cast("string")
    pairs = []
    for t, layout in sorted(layouts.items()):
        pairs += [F.lit(t), F.lit(layout)]
    return F.create_map(*pairs)[topic]


def decode_records(bus: DataFrame, *extra: str) -> DataFrame:
    """Project a bus dump to record keys, arrival time and decoded text."""
    cols = [F.col(c) for c in RECORD_KEY] + [F.col("kafka_ts")]
    cols += [F.col(c) for c in extra]
    return bus.select(*cols, F.col("value").isNull().alias("is_tombstone"),
                      jv.decode_text(F.col("value")).alias("text"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse each decoded record once and expose the envelope fields.

    Adds ``msg`` (VARIANT or NULL), ``is_json_object``, ``producer_id``,
    ``message_id``, ``ingestion_time`` (epoch ms) and ``declared_size``.
    """
    # a filter on a parsed field would carry the parse below it and repeat it there;
    # none moves below a generated column
    items = records.select("*", F.explode(F.array(jv.parse_alone(F.col("text")))).alias("_items"))
    parsed = items.select(*records.columns, F.explode(F.array(jv.alone(F.col("_items")))).alias("msg"))
    return parsed.select(
        "*",
        (F.col("msg").isNotNull() & jv.looks_like_object(F.col("text"))).alias("is_json_object"),
        F.try_variant_get("msg", "$.metadata.producer_id", "string").alias("producer_id"),
        F.try_variant_get("msg", "$.metadata.message_id", "string").alias("message_id"),
        F.try_variant_get("msg", "$.metadata.ingestion_time", "bigint").alias("ingestion_time"),
        F.try_variant_get("msg", "$.metadata.size", "bigint").alias("declared_size"),
    )


def envelope_ok(parsed: DataFrame) -> Column:
    """True when the record is a JSON object with a producer id and a payload."""
    return (F.col("is_json_object") & F.col("producer_id").isNotNull()
            & jv.field(F.col("msg"), "$.payload").isNotNull())


def read_city_messages(spark: SparkSession, bus: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Parsed records of the city-layout topics, with their ``layout``.

    The topic filter is a literal IN list, so it reaches the Parquet scan.
    """
    layouts = {t: l for t, l in topic_layouts(feed_config).items() if l in CITY_LAYOUTS}
    records = bus.where(F.col("topic").isin(list(layouts)))
    parsed = parse_messages(decode_records(records))
    return parsed.withColumn("layout", layout_column(F.col("topic"), layouts))
