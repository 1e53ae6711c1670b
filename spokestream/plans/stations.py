"""Station rows, rejects and the station mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.operators import city
from spokestream.operators.latest import mart_snapshot
from spokestream.operators.envelope import read_city_messages
from spokestream.sources import tables

def checked_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All city elements of the bus dump with their validation outcome."""
    messages = read_city_messages(spark, tables.bus_records(spark, tables_dir),
                                  tables.feed_config(spark, tables_dir))
    return city.checked_city_elements(messages)


def normalized_station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical station row per valid element of every city-layout message,
    each bus record counted once."""
    return city.dedupe_elements(city.valid_rows(checked_elements(spark, tables_dir)))


def station_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element (or list-less message) the normalisation drops, labelled
    with the first reason it failed."""
    return city.dedupe_elements(city.reject_rows(checked_elements(spark, tables_dir)))


def station_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid status of every station over all city feeds, in mart layout.

    Repeated records need no removal here: they cannot change a maximum."""
    return mart_snapshot(city.valid_rows(checked_elements(spark, tables_dir)))


# Expected results as DuckDB SQL over the same tables, used as tests of the
# queries above.  City elements are validated field by field in the same
# order; a repeated key keeps its last value (json_each keeps key order).
CITY_ELEMENTS_CTE = r"""
{messages},
lists AS (SELECT *, CASE WHEN is_obj AND try(json_type(txt, '$.payload.network.stations')) = 'ARRAY'
                         THEN try(json_extract(txt, '$.payload.network.stations[*]')) END AS els FROM msg),
elements AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, ingestion_time, layout,
         unnest(els) AS el, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS element_index
  FROM lists WHERE els IS NOT NULL),
objs AS (SELECT * FROM elements WHERE json_type(el) = 'OBJECT'),
kv AS (SELECT o.topic, o.kafka_partition, o.kafka_offset, o.element_index, je.key, je.type, je.value, je.id
       FROM objs o, json_each(o.el) je),
f AS (
  SELECT topic, kafka_partition, kafka_offset, element_index,
         arg_max(type, id) FILTER (WHERE key = 'free_bikes') AS t_free,
         arg_max(value, id) FILTER (WHERE key = 'free_bikes') AS v_free,
         arg_max(type, id) FILTER (WHERE key = 'empty_slots') AS t_empty,
         arg_max(value, id) FILTER (WHERE key = 'empty_slots') AS v_empty,
         arg_max(type, id) FILTER (WHERE key = 'extra') AS t_extra,
         arg_max(value, id) FILTER (WHERE key = 'extra') AS v_extra,
         arg_max(type, id) FILTER (WHERE key = 'timestamp') AS t_ts,
         arg_max(value, id) FILTER (WHERE key = 'timestamp') AS v_ts,
         arg_max(type, id) FILTER (WHERE key = 'id') AS t_id,
         arg_max(value, id) FILTER (WHERE key = 'id') AS v_id,
         arg_max(type, id) FILTER (WHERE key = 'name') AS t_name,
         arg_max(value, id) FILTER (WHERE key = 'name') AS v_name,
         arg_max(type, id) FILTER (WHERE key = 'latitude') AS t_lat,
         arg_max(value, id) FILTER (WHERE key = 'latitude') AS v_lat,
         arg_max(type, id) FILTER (WHERE key = 'longitude') AS t_lon,
         arg_max(value, id) FILTER (WHERE key = 'longitude') AS v_lon
  FROM kv GROUP BY ALL),
ekv AS (SELECT f.topic, f.kafka_partition, f.kafka_offset, f.element_index, je.key, je.type, je.value, je.id
        FROM f, json_each(f.v_extra) je WHERE f.t_extra = 'OBJECT'),
ex AS (
  SELECT topic, kafka_partition, kafka_offset, element_index,
         arg_max(type, id) FILTER (WHERE key = 'renting') AS t_rent,
         arg_max(value, id) FILTER (WHERE key = 'renting') AS v_rent,
         arg_max(type, id) FILTER (WHERE key = 'returning') AS t_ret,
         arg_max(value, id) FILTER (WHERE key = 'returning') AS v_ret
  FROM ekv GROUP BY ALL),
typed AS (
  SELECT e.topic, e.kafka_partition, e.kafka_offset, e.element_index, e.kafka_ts, e.ingestion_time,
         e.layout, json_type(e.el) = 'OBJECT' AS is_object, f.*, x.t_rent, x.v_rent, x.t_ret, x.v_ret,
         CASE WHEN f.t_ts = 'VARCHAR'
                   AND regexp_full_match(f.v_ts->>'$', '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]')
              THEN CAST(epoch(try_strptime(upper(substr(f.v_ts->>'$', 1, 19)), '%Y-%m-%dT%H:%M:%S')) AS BIGINT)
         END AS secs
  FROM elements e
  LEFT JOIN f USING (topic, kafka_partition, kafka_offset, element_index)
  LEFT JOIN ex x USING (topic, kafka_partition, kafka_offset, element_index)),
checked AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'other' ELSE coalesce(
      CASE WHEN t_free IS NULL THEN 'schema' WHEN t_free IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN t_empty IS NULL THEN 'schema' WHEN t_empty IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN layout <> 'citybikes' THEN NULL WHEN t_extra IS NULL THEN 'schema' WHEN t_extra = 'NULL' THEN 'other'
           WHEN t_extra <> 'OBJECT' THEN 'datatype' WHEN t_rent IS NULL THEN 'schema'
           WHEN t_rent IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN layout <> 'citybikes' THEN NULL WHEN t_extra IS NULL THEN 'schema' WHEN t_extra = 'NULL' THEN 'other'
           WHEN t_extra <> 'OBJECT' THEN 'datatype' WHEN t_ret IS NULL THEN 'schema'
           WHEN t_ret IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN t_ts IS NULL THEN 'schema' WHEN t_ts = 'NULL' THEN 'other' WHEN t_ts <> 'VARCHAR' THEN 'datatype'
           WHEN secs IS NULL THEN 'timestamp' END,
      CASE WHEN t_id IS NULL THEN 'schema' WHEN t_id IN ('VARCHAR', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN t_name IS NULL THEN 'schema' WHEN t_name IN ('VARCHAR', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN t_lat IS NULL THEN 'schema' WHEN t_lat IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END,
      CASE WHEN t_lon IS NULL THEN 'schema' WHEN t_lon IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL') THEN NULL ELSE 'datatype' END)
    END AS reason
  FROM typed),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, element_index, kafka_ts, ingestion_time,
    CASE WHEN t_free = 'NULL' THEN 0 ELSE CAST(trunc(greatest(least(CAST(v_free AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS bikes_available,
    CASE WHEN t_empty = 'NULL' THEN 0 ELSE CAST(trunc(greatest(least(CAST(v_empty AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS docks_available,
    CASE WHEN layout = 'always_open' THEN true WHEN t_rent = 'NULL' THEN false ELSE CAST(v_rent AS DOUBLE) = 1 END AS is_renting,
    CASE WHEN layout = 'always_open' THEN true WHEN t_ret = 'NULL' THEN false ELSE CAST(v_ret AS DOUBLE) = 1 END AS is_returning,
    secs AS last_updated,
    CASE WHEN t_id = 'VARCHAR' THEN v_id->>'$' END AS station_id,
    CASE WHEN t_name = 'VARCHAR' THEN v_name->>'$' END AS name,
    CASE WHEN t_lat = 'NULL' THEN 0.0 ELSE CAST(v_lat AS DOUBLE) END AS latitude,
    CASE WHEN t_lon = 'NULL' THEN 0.0 ELSE CAST(v_lon AS DOUBLE) END AS longitude
  FROM checked WHERE reason IS NULL)
"""


# The city-layout topics of the feed configuration, each with its layout.
CITY_MESSAGES = """
lay AS (SELECT DISTINCT topic, layout FROM feed_config WHERE layout IN ('citybikes', 'always_open')),
msg AS (SELECT m.*, l.layout FROM meta m JOIN lay l ON m.topic = l.topic)"""


def city_sql(body: str, messages: str = CITY_MESSAGES) -> str:
    from spokestream.plans.bus import BUS_TEXT_CTE
    return "WITH " + BUS_TEXT_CTE + "," + CITY_ELEMENTS_CTE.replace("{messages}", messages.strip()) + body


NORMALIZED_STATION_ROWS_SQL = city_sql("""
SELECT topic, kafka_partition, kafka_offset, element_index, bikes_available, docks_available,
       is_renting, is_returning, last_updated, station_id, name, latitude, longitude
FROM valid
""")

STATION_MART_BUILD_SQL = city_sql("""
, w AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC,
          bikes_available DESC, docks_available DESC, is_renting DESC, is_returning DESC,
          name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM valid)
SELECT bikes_available, docks_available, is_renting, is_returning,
       strftime(make_timestamp(last_updated * 1000000), '%Y-%m-%dT%H:%M:%S') AS last_updated,
       station_id, name, latitude, longitude,
       CAST(year(make_timestamp(last_updated * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(last_updated * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(last_updated * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(last_updated * 1000000)) AS INTEGER) AS hour,
       CAST(minute(make_timestamp(last_updated * 1000000)) AS INTEGER) AS minute
FROM w WHERE rn = 1
""")
