"""Declared schemas of the ten source feeds and their readers.

Two feeds describe the same race weekends and share no identifier:

* the results feed -- ``constructors``, ``drivers``, ``races``, ``results`` --
  with integer ids and ``\\N`` for a missing value;
* the event feed -- ``team_positions``, ``race_sessions``, ``session_entries``,
  ``season_races``, ``race_venues``, ``seasons`` -- with text ids.

Every feed carries ``src_order``, the row's position in its source file, which is
what "first" means throughout the library. Schemas are declared, never inferred,
so a stream or a batch read always yields the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import fresh_work_dir
from paddock.sources.warehouse import csv_scan
from paddock.sources.workbook import read_workbooks

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "constructors": _schema(
        ("constructorId", _L), ("constructorRef", _S), ("name", _S), ("nationality", _S), ("url", _S),
        ("src_order", _L),
    ),
    "drivers": _schema(("driverId", _L), ("forename", _S), ("surname", _S), ("nationality", _S), ("src_order", _L)),
    "races": _schema(("raceId", _L), ("year", _L), ("round", _L), ("name", _S), ("date", _S), ("src_order", _L)),
    "results": _schema(
        ("resultId", _L), ("raceId", _L), ("driverId", _L), ("constructorId", _L), ("grid", _L),
        ("position", _S), ("points", _D), ("laps", _L), ("time", _S), ("fastestLap", _S),
        ("fastestLapSpeed", _S), ("delivered", T.TimestampNTZType()), ("src_order", _L),
    ),
    "team_positions": _schema(
        ("raceId", _S), ("teamId", _S), ("team_name", _S), ("team_gender", _S), ("team_nationality", _S),
        ("team_country_code", _S), ("position", _L), ("src_order", _L),
    ),
    "race_sessions": _schema(
        ("eventId", _S), ("raceId", _S), ("description", _S), ("scheduled", _S), ("scheduled_end", _S),
        ("status", _S), ("weather", _S), ("air_temperature", _L), ("track_temperature", _L), ("humidity", _L),
        ("src_order", _L),
    ),
    "session_entries": _schema(
        ("eventId", _S), ("driverId", _S), ("teamId", _S), ("driver_name", _S), ("driver_gender", _S),
        ("driver_nationality", _S), ("driver_country_code", _S), ("position", _L), ("grid", _L), ("laps", _L),
        ("pitstop_count", _L), ("time", _S), ("fastest_lap_time", _S), ("status", _S), ("src_order", _L),
    ),
    "season_races": _schema(
        ("raceId", _S), ("seasonId", _S), ("scheduled", _S), ("scheduled_end", _S), ("src_order", _L),
    ),
    "race_venues": _schema(
        ("raceId", _S), ("venueId", _S), ("name", _S), ("city", _S), ("country", _S), ("country_code", _S),
        ("coordinates", _S), ("venue_length", _D), ("curves_left", _L), ("curves_right", _L), ("laps", _L),
        ("src_order", _L),
    ),
    "seasons": _schema(
        ("seasonId", _S), ("description", _S), ("scheduled", _S), ("scheduled_end", _S), ("src_order", _L),
    ),
}

RESULTS_FEED = ("constructors", "drivers", "races", "results")
EVENT_FEED = ("team_positions", "race_sessions", "session_entries", "season_races", "race_venues", "seasons")
ALL_FEEDS = RESULTS_FEED + EVENT_FEED


def feed_path(feeds_dir: str, name: str) -> str:
    """Location of one feed inside a folder of Parquet feeds."""
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def feed_folder(source_dir: str, name: str) -> str:
    """Folder of one feed's source files."""
    return f"{source_dir.rstrip('/')}/{name}"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed whole, with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feeds_dir, name))


def read_feeds(spark: SparkSession, feeds_dir: str, names=ALL_FEEDS) -> dict[str, DataFrame]:
    """Read several feeds; the result is a name -> DataFrame map."""
    return {n: read_feed(spark, feeds_dir, n) for n in names}


def read_source_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The ten feeds as they arrive, each in its own folder of ``source_dir``.

    The results feed is headed CSV and the event feed ``.xlsx`` workbooks. A feed may fill
    several files; ``src_order`` is taken from their names and the rows' places in them.
    Every feed is parsed once and kept as Parquet for the run, since the builders read some
    of them several times.
    """
    staged = fresh_work_dir(spark, "source-files")
    for name in ALL_FEEDS:
        read = csv_scan if name in RESULTS_FEED else read_workbooks
        rows = read(spark, feed_folder(source_dir, name), FEED_SCHEMAS[name], position="src_order")
        rows.write.parquet(feed_path(staged, name))
    return read_feeds(spark, staged)


def table_scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a whole warehouse table, by catalog name or by Parquet path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def inline_rows(spark: SparkSession, rows, schema: str | T.StructType) -> DataFrame:
    """Turn a short list of literal records into a table.

    The records become one literal array expanded on executors, so the plan is a
    local relation whose size the optimizer knows: joins against it can be
    broadcast, where a table made from a driver-side RDD has no size estimate.
    """
    st = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*records).cast(T.ArrayType(st))))
