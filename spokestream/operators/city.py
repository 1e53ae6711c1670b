"""Normalising city-layout station lists into canonical station rows.

One exploded row per station element is checked field by field in the order
free_bikes, empty_slots, extra.renting, extra.returning (citybikes only),
timestamp, id, name, latitude, longitude.  The first failure labels the
element: ``schema`` for an absent key, ``datatype`` for the wrong JSON type,
``timestamp`` for time text that is not a real ISO instant, ``other`` for a
JSON null element, timestamp or extra.  A message without a station list is
one ``envelope`` reject.  Valid siblings of a bad element are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.functions import jsonvalue as jv
from spokestream.functions.timefmt import iso_instant_seconds
from spokestream.operators.envelope import RECORD_KEY

STATION_COLUMNS = ["bikes_available", "docks_available", "is_renting", "is_returning",
                   "last_updated", "station_id", "name", "latitude", "longitude"]

ROW_COLUMNS = RECORD_KEY + ["element_index"] + STATION_COLUMNS
REJECT_COLUMNS = RECORD_KEY + ["element_index", "reason", "element"]
ELEMENT_KEY = RECORD_KEY + ["element_index"]

# Outcome of the marker row that stands for an empty station list; it is
# neither a valid row nor a reject, but keeps the message visible.
EMPTY_LIST = "empty_list"
ELEMENT_REASONS = ("schema", "datatype", "timestamp", "other")

ELEMENT_FIELDS = ("free_bikes", "empty_slots", "extra", "timestamp", "id", "name", "latitude", "longitude")

# Order in which the validity of the fields is decided; ties between winning
# rows of one station are broken by the same columns after last_updated.
TIE_BREAK_COLUMNS = ["bikes_available", "docks_available", "is_renting", "is_returning",
                     "name", "latitude", "longitude"]


def _number_check(t: Column) -> Column:
    return (F.when(t.isNull(), F.lit("schema"))
            .when(jv.is_number_type(t) | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(F.lit("datatype")))


def _text_check(t: Column) -> Column:
    return (F.when(t.isNull(), F.lit("schema"))
            .when((t == "STRING") | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(F.lit("datatype")))


def _count(v: Column, t: Column) -> Column:
    return F.when(t == "VOID", F.lit(0)).otherwise(jv.truncate_to_int(v))


def _flag(v: Column, t: Column) -> Column:
    return F.when(t == "VOID", F.lit(False)).otherwise(v == 1.0)


def _coordinate(v: Column, t: Column) -> Column:
    return F.when(t == "VOID", F.lit(0.0)).otherwise(v)


def explode_station_lists(messages: DataFrame, stations: Column | None = None) -> DataFrame:
    """One row per station element, plus one marker row (NULL element) for each
    message whose station list is missing, null or not an array, and one for
    each empty list.  Adds ``has_list``, ``element_index`` and ``el``.
    ``stations`` is the list, by default that of a city message.
    """
    arr = jv.station_array(F.col("msg"), "$.payload.network.stations") if stations is None else stations
    with_list = messages.withColumn("stations", arr)
    placeholder = F.array(F.lit(None).cast("variant"))
    exploded = with_list.select(
        "*", F.col("stations").isNotNull().alias("has_list"),
        F.posexplode_outer(F.coalesce(F.col("stations"), placeholder)).alias("element_index", "el"))
    return exploded.drop("stations").withColumn(
        "element_index",
        F.when(F.col("has_list"), F.col("element_index").cast("int")))


def check_elements(elements: DataFrame) -> DataFrame:
    """Label each exploded element with ``reason`` (NULL when valid) and compute
    the nine station columns.  Needs ``layout``, ``has_list`` and ``el``."""
    c = F.col
    city = c("layout") == "citybikes"
    # an element's fields are read together: each single look-up would search all its keys
    fields = elements.withColumn("_f", jv.object_fields(c("el"), *ELEMENT_FIELDS))
    fields = fields.withColumn("_x", jv.object_fields(c("_f.extra"), "renting", "returning"))
    typed = fields.select(
        *elements.columns,
        c("_f").isNotNull().alias("_is_object"),
        c("_f.extra").isNull().alias("_no_extra"), F.is_variant_null("_f.extra").alias("_null_extra"),
        c("_x").isNull().alias("_other_extra"),
        jv.json_type(c("_f.free_bikes")).alias("_t_free"), jv.as_double(c("_f.free_bikes")).alias("_v_free"),
        jv.json_type(c("_f.empty_slots")).alias("_t_empty"), jv.as_double(c("_f.empty_slots")).alias("_v_empty"),
        jv.json_type(c("_x.renting")).alias("_t_rent"), jv.as_double(c("_x.renting")).alias("_v_rent"),
        jv.json_type(c("_x.returning")).alias("_t_ret"), jv.as_double(c("_x.returning")).alias("_v_ret"),
        jv.json_type(c("_f.timestamp")).alias("_t_ts"), jv.as_string(c("_f.timestamp")).alias("_v_ts"),
        jv.json_type(c("_f.id")).alias("_t_id"), jv.as_string(c("_f.id")).alias("_v_id"),
        jv.json_type(c("_f.name")).alias("_t_name"), jv.as_string(c("_f.name")).alias("_v_name"),
        jv.json_type(c("_f.latitude")).alias("_t_lat"), jv.as_double(c("_f.latitude")).alias("_v_lat"),
        jv.json_type(c("_f.longitude")).alias("_t_lon"), jv.as_double(c("_f.longitude")).alias("_v_lon"),
    )
    seconds = iso_instant_seconds(c("_v_ts"))
    typed = typed.withColumn("_seconds", seconds)

    def extra_check(flag_t: Column) -> Column:
        return (F.when(~city, F.lit(None).cast("string"))
                .when(c("_no_extra"), F.lit("schema"))
                .when(c("_null_extra"), F.lit("other"))
                .when(c("_other_extra"), F.lit("datatype"))
                .otherwise(_number_check(flag_t)))

    ts_check = (F.when(c("_t_ts").isNull(), F.lit("schema"))
                .when(c("_t_ts") == "VOID", F.lit("other"))
                .when(c("_t_ts") != "STRING", F.lit("datatype"))
                .when(c("_seconds").isNull(), F.lit("timestamp")))
    field_reason = F.coalesce(
        _number_check(c("_t_free")), _number_check(c("_t_empty")),
        extra_check(c("_t_rent")), extra_check(c("_t_ret")), ts_check,
        _text_check(c("_t_id")), _text_check(c("_t_name")),
        _number_check(c("_t_lat")), _number_check(c("_t_lon")))
    reason = (F.when(~c("has_list"), F.lit("envelope"))
              .when(c("element_index").isNull(), F.lit(EMPTY_LIST))
              .when(~c("_is_object"), F.lit("other"))
              .otherwise(field_reason))

    always_open = F.col("layout") == "always_open"
    outcome = F.struct(
        reason.alias("reason"),
        _count(c("_v_free"), c("_t_free")).alias("bikes_available"),
        _count(c("_v_empty"), c("_t_empty")).alias("docks_available"),
        F.when(always_open, F.lit(True)).otherwise(_flag(c("_v_rent"), c("_t_rent"))).alias("is_renting"),
        F.when(always_open, F.lit(True)).otherwise(_flag(c("_v_ret"), c("_t_ret"))).alias("is_returning"),
        c("_seconds").alias("last_updated"),
        c("_v_id").alias("station_id"),
        c("_v_name").alias("name"),
        _coordinate(c("_v_lat"), c("_t_lat")).alias("latitude"),
        _coordinate(c("_v_lon"), c("_t_lon")).alias("longitude"),
    )
    # a filter on the reason would repeat every look-up below it; none moves below a generated column
    return typed.select(*elements.columns, F.explode(F.array(outcome)).alias("_outcome")).select(
        *elements.columns, "_outcome.*")


def checked_city_elements(city_messages: DataFrame) -> DataFrame:
    """Every city element (and list-less message) with its validation outcome."""
    return check_elements(explode_station_lists(city_messages))


def valid_rows(checked: DataFrame) -> DataFrame:
    """Canonical station rows of the elements that passed every check."""
    return checked.where(F.col("reason").isNull()).select(*ROW_COLUMNS)


def reject_rows(checked: DataFrame) -> DataFrame:
    """Rejected elements and list-less messages, with the element's JSON text."""
    return checked.where(F.col("reason").isNotNull() & (F.col("reason") != EMPTY_LIST)).select(
        *RECORD_KEY, "element_index", "reason", F.to_json(F.col("el")).alias("element"))


def dedupe_elements(rows: DataFrame) -> DataFrame:
    """Drop copies of one record (equal topic, partition and offset) after the
    rows were narrowed, so the raw value never crosses a shuffle."""
    return rows.dropDuplicates(ELEMENT_KEY)


def latest_struct() -> Column:
    """Struct whose maximum is the winning station row: greatest last_updated,
    then the tie-break columns, a NULL losing (Spark orders NULL lowest)."""
    return F.struct(*[F.col(c) for c in ["last_updated"] + TIE_BREAK_COLUMNS])
