"""Station status and station information rows, routed by producer.

Status and information come either from the GBFS system (one message-level
``last_updated`` for all elements) or from the CityBikes feed used for
enrichment (per-element ISO times, validated like the city normalisation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.functions import jsonvalue as jv
from spokestream.operators import city
from spokestream.operators.envelope import RECORD_KEY, decode_records, parse_messages

# Producer ids that select a layout, and the topics they publish to.
GBFS_STATUS_PRODUCER = "producer_station_status"
GBFS_INFORMATION_PRODUCER = "producer_station_information"
CITY_ENRICH_PRODUCER = "producer_station-san_francisco"
STATUS_TOPICS = ("station_status", "station_data_sf")
INFORMATION_TOPICS = ("station_information", "station_data_sf")

STATUS_COLUMNS = RECORD_KEY + ["element_index", "bikes_available", "docks_available",
                               "is_renting", "is_returning", "last_updated", "station_id"]
INFO_COLUMNS = RECORD_KEY + ["element_index", "station_id", "name", "latitude", "longitude",
                             "last_updated"]

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def read_messages(bus: DataFrame, topics) -> DataFrame:
    """Parsed records of the given topics (topic filter reaches the scan)."""
    return parse_messages(decode_records(bus.where(F.col("topic").isin(list(topics)))))


def lenient_count(v: Column) -> Column:
    """JSON null -> 0, number -> truncated int, anything else -> NULL."""
    t = jv.json_type(v)
    return (F.when(t == "VOID", F.lit(0))
            .when(jv.is_number_type(t), jv.truncate_to_int(jv.as_double(v))))


def _lenient_flag(v: Column) -> Column:
    t = jv.json_type(v)
    return F.when(t == "VOID", F.lit(False)).when(jv.is_number_type(t), jv.as_double(v) == 1.0)


def _lenient_coordinate(v: Column) -> Column:
    t = jv.json_type(v)
    return F.when(t == "VOID", F.lit(0.0)).when(jv.is_number_type(t), jv.as_double(v))


def declared_int(v: Column) -> Column:
    """A field read under a declared integer schema: whole JSON numbers within
    int32 only; null, absent, fractional or non-numeric values give NULL."""
    t = jv.json_type(v)
    x = jv.as_double(v)
    return F.when(t.isin(*_INT_TYPES) & (x >= jv.INT32_MIN) & (x <= jv.INT32_MAX), x.cast("int"))


def gbfs_elements(messages: DataFrame) -> DataFrame:
    """Object elements of ``payload.data.stations`` with the message time."""
    arr = jv.station_array(F.col("msg"), "$.payload.data.stations")
    lu = F.try_variant_get("msg", "$.payload.last_updated", "double")
    exploded = messages.select(
        *RECORD_KEY, "kafka_ts", jv.truncate_to_long(lu).alias("message_updated"),
        F.posexplode(arr).alias("element_index", "el"))
    return exploded.where(jv.is_object_type(jv.json_type(F.col("el"))))


def _routed(messages: DataFrame, gbfs_producer: str, gbfs_fields: dict[str, Column]) -> DataFrame:
    """Station rows of a GBFS producer and the enrichment city feed, from one pass.

    Each message's producer picks its station list and how an element is read:
    ``gbfs_fields`` for GBFS objects, the city validation for the others."""
    own = F.col("producer_id") == gbfs_producer
    updated = F.try_variant_get("msg", "$.payload.last_updated", "double")
    chosen = messages.where(F.col("producer_id").isin(gbfs_producer, CITY_ENRICH_PRODUCER)).select(
        "*", own.alias("is_gbfs"), jv.truncate_to_long(updated).alias("message_updated"),
        F.lit("citybikes").alias("layout"))
    stations = (F.when(F.col("is_gbfs"), jv.station_array(F.col("msg"), "$.payload.data.stations"))
                .otherwise(jv.station_array(F.col("msg"), "$.payload.network.stations")))
    elements = city.check_elements(city.explode_station_lists(chosen, stations))
    usable = F.when(F.col("is_gbfs"), jv.is_object_type(jv.json_type(F.col("el")))).otherwise(F.col("reason").isNull())
    return elements.where(usable).select(
        *RECORD_KEY, "element_index",
        *[F.when(F.col("is_gbfs"), value).otherwise(F.col(name)).alias(name) for name, value in gbfs_fields.items()])


def route_status(messages: DataFrame) -> DataFrame:
    """Status rows from GBFS status and the enrichment city feed, picked by
    ``metadata.producer_id``; other producers give no rows.  For GBFS, e-bikes are
    not added and the time is the message's ``last_updated``."""
    el = F.col("el")
    return _routed(messages, GBFS_STATUS_PRODUCER, {
        "bikes_available": lenient_count(jv.field(el, "$.num_bikes_available")),
        "docks_available": lenient_count(jv.field(el, "$.num_docks_available")),
        "is_renting": _lenient_flag(jv.field(el, "$.is_renting")),
        "is_returning": _lenient_flag(jv.field(el, "$.is_returning")),
        "last_updated": F.col("message_updated"),
        "station_id": F.try_variant_get(el, "$.station_id", "string")}).select(*STATUS_COLUMNS)


def route_information(messages: DataFrame) -> DataFrame:
    """Information rows from GBFS information and the enrichment city feed."""
    el = F.col("el")
    return _routed(messages, GBFS_INFORMATION_PRODUCER, {
        "station_id": F.try_variant_get(el, "$.station_id", "string"),
        "name": F.try_variant_get(el, "$.name", "string"),
        "latitude": _lenient_coordinate(jv.field(el, "$.lat")),
        "longitude": _lenient_coordinate(jv.field(el, "$.lon")),
        "last_updated": F.col("message_updated")}).select(*INFO_COLUMNS)


def gbfs_status_declared(messages: DataFrame) -> DataFrame:
    """Status read under the declared integer schema, counting e-bikes into
    available bikes (NULL if either count is NULL)."""
    el = F.col("el")
    flag = lambda p: F.when(declared_int(jv.field(el, p)).isNotNull(),
                            declared_int(jv.field(el, p)) == 1)
    return gbfs_elements(messages).select(
        F.try_variant_get(el, "$.station_id", "string").alias("station_id"),
        (declared_int(jv.field(el, "$.num_bikes_available"))
         + declared_int(jv.field(el, "$.num_ebikes_available"))).alias("bikes_available"),
        declared_int(jv.field(el, "$.num_docks_available")).alias("docks_available"),
        flag("$.is_renting").alias("is_renting"), flag("$.is_returning").alias("is_returning"),
        F.col("message_updated").alias("last_updated"),
        "kafka_partition", "kafka_offset",
        F.col("element_index").cast("int").alias("element_index"))


def gbfs_documents(latest: DataFrame) -> DataFrame:
    """Each topic's present state as a GBFS status and a GBFS information document.

    ``latest`` holds one row a station.  Returns ``topic``, ``document`` and ``body``, whose stations are
    ordered by their id.  A document is one row, as large as its network."""
    flag = lambda c: F.col(c).cast("int").alias(c)
    status = F.struct("station_id", F.col("bikes_available").alias("num_bikes_available"),
                      F.col("docks_available").alias("num_docks_available"), flag("is_renting"), flag("is_returning"),
                      F.col("last_updated").alias("last_reported"))
    information = F.struct("station_id", "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    networks = latest.groupBy("topic").agg(
        F.max("last_updated").alias("last_updated"),
        # one row a station, so only its id decides the order
        F.array_sort(F.collect_list(F.struct("station_id", status.alias("status"), information.alias("information")))).alias("s"))

    def document(name: str, part: str) -> Column:
        body = F.struct("last_updated", F.lit(10).alias("ttl"), F.struct(F.col(f"s.{part}").alias("stations")).alias("data"))
        return F.struct(F.lit(name).alias("document"), F.to_json(body, {"ignoreNullFields": "false"}).alias("body"))

    both = F.array(document("station_status", "status"), document("station_information", "information"))
    return networks.select("topic", F.explode(both).alias("d")).select("topic", "d.*")
