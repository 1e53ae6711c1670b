"""Loading the station mart one day after another, with a log of what each load changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spokestream.operators import city, quality
from spokestream.operators.envelope import CITY_LAYOUTS, RECORD_KEY, read_city_messages
from spokestream.operators.latest import latest_per_station, to_mart_rows
from spokestream.session import materialize, scratch_dir
from spokestream.sources import mart as mart_io
from spokestream.sources import tables, versioned

LOG_SCHEMA = ("day date, records bigint, valid_rows bigint, rejects bigint, stations bigint, new_stations bigint, "
              "changed_stations bigint, unplaced_stations bigint")

# Taken while a day's stations are written, or from the written ones if a load was cut short after that.
_MEASURES = ("count(1) AS stations", "count_if(is_new) AS new_stations", "count_if(is_changed) AS changed_stations",
             "count_if(latitude = 0 AND longitude = 0) AS unplaced_stations", "count_if(nth = 2) AS duplicated",
             "count_if(latitude IS NULL AND longitude IS NULL) AS missing")


def _merged(before: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The latest row of every station after new rows, whether it is new or changed, and its number
    among rows of its station, which is 1 in a sound mart."""
    rows = rows.select(*city.STATION_COLUMNS)
    if before is None:
        found = latest_per_station(rows).withColumns({"is_new": F.lit(True), "is_changed": F.lit(False)})
    else:
        before = before.select(*city.STATION_COLUMNS)
        old = before.select(F.col("station_id").alias("old_id"), F.struct(*city.STATION_COLUMNS).alias("old"))
        now = latest_per_station(before.unionByName(rows))
        found = now.join(old, now.station_id.eqNullSafe(old.old_id), "left").withColumns({
            "is_new": F.col("old").isNull(),
            "is_changed": F.col("old").isNotNull() & ~F.struct(*city.STATION_COLUMNS).eqNullSafe(F.col("old"))})
        found = found.drop("old_id", "old")
    return found.withColumn("nth", F.row_number().over(Window.partitionBy("station_id").orderBy("last_updated")))


def _load_stations(spark: SparkSession, rows: DataFrame, root: str, source: int) -> dict[str, int]:
    """Merge rows into the stored stations and return what was measured meanwhile."""
    done = versioned.written(spark, root, source)
    if done is not None:
        return spark.read.parquet(done).agg(*map(F.expr, _MEASURES)).first().asDict()
    seen = Observation()
    merged = _merged(versioned.read_latest(spark, root), rows)
    versioned.write_version(merged.observe(seen, *map(F.expr, _MEASURES)), root, source)
    return seen.get


def load_day(spark: SparkSession, checked: DataFrame, day: dt.date, root: str, now: dt.datetime | None = None) -> None:
    """Replace the mart below ``root`` by one that includes a day's checked elements, append its health
    metrics, and log the load last, so that a load without a log entry can be run again."""
    number = (day - dt.date(1970, 1, 1)).days
    checked = materialize(checked.select(*city.ELEMENT_KEY, "reason", *city.STATION_COLUMNS)
                          .dropDuplicates(city.ELEMENT_KEY))
    valid = F.col("reason").isNull()
    came = checked.agg(F.count_distinct(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RECORD_KEY)).alias("records"),
                       F.count_if(valid).alias("valid_rows"),
                       F.count_if(~valid & (F.col("reason") != city.EMPTY_LIST)).alias("rejects")).first()
    found = _load_stations(spark, checked.where(valid), f"{root}/stations", number)
    stations = spark.read.parquet(versioned.written(spark, f"{root}/stations", number))
    written = mart_io.write_mart(to_mart_rows(stations), f"{root}/mart", number)
    now = now or dt.datetime.now(dt.timezone.utc)
    age = (now.timestamp() - versioned.written_at(spark, written)) / 60
    health = [(quality.METRIC_FRESHNESS, age, age > quality.FRESHNESS_LIMIT_MINUTES),
              (quality.METRIC_DUPLICATES, float(found["duplicated"]), None), (quality.METRIC_MISSING, float(found["missing"]), None)]
    mart_io.write_metrics(spark.createDataFrame(
        [(*row, written, now) for row in health],
        "metric string, value double, is_stale boolean, source string, measured_at timestamp"), f"{root}/metrics")
    entry = (day, *came, *(found[c] for c in ("stations", "new_stations", "changed_stations", "unplaced_stations")))
    versioned.write_version(spark.createDataFrame([entry], LOG_SCHEMA), f"{root}/log", number)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each loaded day."""
    folders = [path for _, path in versioned.committed(spark, f"{root}/log")]
    return spark.read.schema(LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOG_SCHEMA)


def load_by_day(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Load every UTC day of bus arrivals that the log below ``root`` lacks, oldest first."""
    records, config = tables.bus_records(spark, tables_dir), tables.feed_config(spark, tables_dir)
    messages = read_city_messages(spark, records, config)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("kafka_ts") / 86400).cast("int"))
    topics = config.where(F.col("layout").isin(*CITY_LAYOUTS)).select("topic").distinct()
    days = records.join(topics, "topic", "left_semi").select(day.alias("day")).distinct()
    for (d,) in days.join(read_log(spark, root), "day", "left_anti").orderBy("day").collect():
        start = F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86400))
        today = messages.where((F.col("kafka_ts") >= start) & (F.col("kafka_ts") < start + F.expr("INTERVAL 1 DAY")))
        load_day(spark, city.checked_city_elements(today), d, root)
    return read_log(spark, root)


def mart_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What came in, what changed and how sound the mart was, for each day that it was loaded with."""
    return load_by_day(spark, tables_dir, scratch_dir(spark, "mart-load"))
