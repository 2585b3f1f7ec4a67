"""Jobs over the raw line feeds: numbers, JSON people, geo-tagged order logs,
and the one-to-one line mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import cents, parse_int
from brook.operators.iterate import subtract_until_nonpositive as subtract_loop
from brook.operators.joins import box_lookup
from brook.operators.records import (
    JSON_INTEGER_TYPES,
    JSON_NUMBER_PREFIXES,
    json_get,
    json_is,
    json_object,
    json_type,
    tag_rows,
)
from brook.plans.feeds import feed, write_split
from brook.session import new_work_dir, prepare
from brook.sources.tables import read_table


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line mapped one to one: upper-cased (full Unicode mapping,
    independent of locale), tagged with a fixed suffix, and paired with 1."""
    prepare(spark)
    rows = read_table(spark, data_dir, "feed_lines")
    upper = F.upper("line")
    return rows.select(
        "line_no", upper.alias("upper"), F.concat(upper, F.lit("666")).alias("tagged"),
        F.lit(1).alias("one"),
    )


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed(spark, data_dir, "numbers").select("line_no", "line")


def even_number_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The even 32-bit integers of the numbers feed; other lines are dropped silently."""
    rows = _numbers(spark, data_dir).withColumn("number", parse_int("line", 32))
    return rows.where(F.col("number") % 2 == 0).select("line_no", "number")


def number_side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line tagged odd, even or text; each tag also goes to its own output.

    Odd is tested as ``n % 2 != 0`` so negative odd numbers count. The main
    output keeps every line; the side outputs are written in one pass as one
    table partitioned by tag (``tag=odd``, ``tag=even``, ``tag=text``).
    """
    rows = _numbers(spark, data_dir).withColumn("number", parse_int("line", 32))
    tagged = tag_rows(
        rows,
        [(F.col("number").isNull(), "text"), (F.col("number") % 2 != 0, "odd")],
        default="even",
    ).select("line_no", "line", "number", "tag")
    path = new_work_dir(spark, "numbers-by-tag")
    tagged.write.mode("overwrite").partitionBy("tag").parquet(path)
    return tagged


def subtract_until_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 64-bit integer line fed back through subtract-3 until it is at most 0
    (at least once): where it ends and after how many rounds."""
    rows = _numbers(spark, data_dir).withColumn("start", parse_int("line", 64))
    return subtract_loop(rows.where(F.col("start").isNotNull()), "start", 3).select(
        "line_no", "start", "result", "rounds"
    )


def json_people_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed JSON person lines as (line_no, name, age, fv); others rejected.

    A line is good when, trimmed, it is one JSON object whose ``name`` is a
    string, whose ``age`` is an integer within 32 bits and whose ``fv`` is a
    number, each also allowed to be null or absent. Bad lines are written
    with their line_no to a rejected table.
    """
    rows = feed(spark, data_dir, "people").select("line_no", "line")
    obj = json_object("line")
    parsed = rows.withColumn("_obj", obj).withColumn("age", json_get(F.col("_obj"), "age", "int"))
    good = (
        F.col("_obj").isNotNull()
        & json_is(F.col("_obj"), "name", "STRING")
        & json_is(F.col("_obj"), "age", *JSON_INTEGER_TYPES)
        & json_is(F.col("_obj"), "fv", *JSON_NUMBER_PREFIXES)
        & (F.col("age").isNotNull() | json_is(F.col("_obj"), "age"))
    )
    classified = parsed.select(
        "line_no", "line",
        json_get(F.col("_obj"), "name", "string").alias("name"),
        "age",
        json_get(F.col("_obj"), "fv", "double").alias("fv"),
        F.coalesce(good, F.lit(False)).alias("good"),
    )
    kept, _ = write_split(classified, "good", "people-by-quality")
    return kept.select("line_no", "name", "age", "fv")


def _coordinate(obj, field: str):
    """A JSON number, or a string holding a decimal number, as a double; else null."""
    t = json_type(obj, field)
    text = json_get(obj, field, "string")
    is_number = F.lit(False)
    for prefix in JSON_NUMBER_PREFIXES:
        is_number = is_number | t.startswith(prefix)
    decimal = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(is_number, json_get(obj, field, "double")).when(
        (t == "STRING") & decimal, text.try_cast("double")
    )


def geo_logs_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo lines with their parsed fields and ``parsed``: whether the line is
    one JSON object (the others are set aside)."""
    rows = feed(spark, data_dir, "geo").select("line_no", "arrival_ts", "line")
    obj = json_object("line")
    return rows.withColumn("_obj", obj).select(
        "line_no", "arrival_ts", "line",
        json_get(F.col("_obj"), "oid", "string").alias("oid"),
        _coordinate(F.col("_obj"), "longitude").alias("longitude"),
        _coordinate(F.col("_obj"), "latitude").alias("latitude"),
        F.when(json_is(F.col("_obj"), "money", *JSON_NUMBER_PREFIXES),
               json_get(F.col("_obj"), "money", "double")).alias("money"),
        F.col("_obj").isNotNull().alias("parsed"),
    )


def geo_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed geo-tagged order logs (line_no, arrival_ts, oid, longitude,
    latitude, money) and the lines that are not one JSON object."""
    rows = feed(spark, data_dir, "geo").select("line_no", "arrival_ts", "line")
    parsed = rows.withColumn("_obj", json_object("line"))
    good = parsed.where(F.col("_obj").isNotNull()).select(
        "line_no", "arrival_ts",
        json_get(F.col("_obj"), "oid", "string").alias("oid"),
        _coordinate(F.col("_obj"), "longitude").alias("longitude"),
        _coordinate(F.col("_obj"), "latitude").alias("latitude"),
        F.when(json_is(F.col("_obj"), "money", *JSON_NUMBER_PREFIXES),
               json_get(F.col("_obj"), "money", "double")).alias("money"),
    )
    bad = parsed.where(F.col("_obj").isNull()).select("line_no", "line")
    return good, bad


def _locate(spark: SparkSession, data_dir: str, logs: DataFrame) -> DataFrame:
    areas = read_table(spark, data_dir, "geo_areas")
    return box_lookup(logs, areas, "longitude", "latitude", ["province", "city"])


def geo_log_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo-tagged order logs with province and city found by reverse geocoding;
    lines that are not JSON objects are set aside in their own table."""
    kept, _ = write_split(geo_logs_flagged(spark, data_dir), "parsed", "geo-by-parse")
    return _locate(spark, data_dir, kept.drop("line")).select(
        "line_no", "oid", "longitude", "latitude", "province", "city"
    )


def geo_city_daily_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival and located province and city: logs and money in cents."""
    good, _ = geo_logs(spark, data_dir)
    located = _locate(spark, data_dir, good)
    return located.groupBy(F.to_date("arrival_ts").alias("day"), "province", "city").agg(
        F.count(F.lit(1)).alias("logs"),
        F.coalesce(F.sum(cents("money")), F.lit(0)).cast("bigint").alias("money_cents"),
    )


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.

MAP_COLUMNS_SQL = """
SELECT line_no, upper(line) AS upper, upper(line) || '666' AS tagged, 1 AS one FROM feed_lines"""

_NUMBERS = """
SELECT line_no, line, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS number
FROM feed_lines WHERE feed = 'numbers'"""

EVEN_NUMBER_FILTER_SQL = f"SELECT line_no, number FROM ({_NUMBERS}) WHERE number % 2 = 0"

NUMBER_SIDE_OUTPUT_ROUTING_SQL = f"""
SELECT line_no, line, number,
  CASE WHEN number IS NULL THEN 'text' WHEN number % 2 <> 0 THEN 'odd' ELSE 'even' END AS tag
FROM ({_NUMBERS})"""

SUBTRACT_UNTIL_NONPOSITIVE_SQL = """
SELECT line_no, v AS start, v - 3 * r AS result, r AS rounds FROM (
  SELECT line_no, v, CASE WHEN v <= 0 THEN 1 ELSE CAST(v // 3 + CASE WHEN v % 3 <> 0 THEN 1 ELSE 0 END AS BIGINT) END AS r
  FROM (SELECT line_no, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS v
        FROM feed_lines WHERE feed = 'numbers')
  WHERE v IS NOT NULL AND v >= -9223372036854775805)"""

_GEO = """
WITH g AS (
  SELECT line_no, arrival_ts, TRY_CAST(trim(line, E' \\t\\n\\r') AS JSON) AS j FROM feed_lines WHERE feed = 'geo'
), parsed AS (
  SELECT line_no, arrival_ts, j ->> 'oid' AS oid,
    CASE WHEN json_type(j, 'longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j -> 'longitude' AS DOUBLE)
         WHEN json_type(j, 'longitude') = 'VARCHAR' AND regexp_full_match(j ->> 'longitude', '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
           THEN CAST(j ->> 'longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, 'latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j -> 'latitude' AS DOUBLE)
         WHEN json_type(j, 'latitude') = 'VARCHAR' AND regexp_full_match(j ->> 'latitude', '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
           THEN CAST(j ->> 'latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, 'money') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j -> 'money' AS DOUBLE) END AS money
  FROM g WHERE json_type(j) = 'OBJECT'
), located AS (
  SELECT p.*, a.province, a.city FROM parsed p LEFT JOIN geo_areas a
    ON p.longitude >= a.min_lon AND p.longitude < a.max_lon AND p.latitude >= a.min_lat AND p.latitude < a.max_lat
)
"""

GEO_LOG_ENRICHMENT_SQL = _GEO + "SELECT line_no, oid, longitude, latitude, province, city FROM located"

GEO_CITY_DAILY_MONEY_SQL = _GEO + """
SELECT CAST(arrival_ts AS DATE) AS day, province, city, count(*) AS logs,
  coalesce(sum(CAST(round(money * 100) AS BIGINT)), 0) AS money_cents
FROM located GROUP BY ALL"""
