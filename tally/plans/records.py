"""Jobs over delimited and fixed-width record lines: listen logs, weather
stations, sales files and stored count files.

Distinct counts are exact (``count(DISTINCT …)``): Spark de-duplicates the
(key, value) pairs with partial aggregation before counting per key, so a hot
key (one track in a tenth of all plays) is spread over many tasks instead of
building one in-memory set. The approximate variant uses HyperLogLog++ sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators import records as R
from tally.operators.aggregates import count_by, distinct_count_by
from tally.operators.ordering import top_distinct_scores, top_k
from tally.plans.hashtags import utc_day

# ----------------------------------------------------------------- listens


def listen_records(log: DataFrame) -> DataFrame:
    """``(source_file, line_no, received_at, user_id, track_id, valid)``."""
    keep = ["source_file", "line_no", "received_at"]
    return R.parse_listens(log, "line", keep).select(*keep, "user_id", "track_id", "valid")


def invalid_listen_records(log: DataFrame) -> DataFrame:
    """One row ``invalid_records``: lines that are not valid records."""
    return R.parse_listens(log).agg(
        F.coalesce(F.count_if(~F.col("valid")), F.lit(0)).cast("long").alias("invalid_records")
    )


def unique_listeners(log: DataFrame, unskipped_only: bool = False) -> DataFrame:
    """``(track_id, listeners)``: distinct users per track over valid lines.

    ``unskipped_only`` keeps only plays whose skipped flag is ``0``.
    """
    plays = R.valid_listens(log)
    if unskipped_only:
        plays = plays.where(F.col("skipped") == "0")
    return distinct_count_by(plays, ["track_id"], "user_id", "listeners")


def approx_unique_listeners(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(track_id, listeners)`` estimated with one HLL sketch per track.

    The sketch (Apache DataSketches HLL, ``2**lg_k`` buckets, about
    ``1.04 / sqrt(2**lg_k)`` relative error) stays a short exact list while a
    track has few listeners and never grows past its fixed size, so memory per
    track is bounded however many plays it has; partial sketches merge across
    tasks.
    """
    return (
        R.valid_listens(log)
        .groupBy("track_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("listeners"))
    )


def _distinct_deliveries(log: DataFrame) -> DataFrame:
    # Rows equal in (source_file, line_no) are identical copies of one delivery,
    # so a plain distinct (a hash aggregate on all columns) removes them.
    return log.distinct()


def track_play_counts(log: DataFrame) -> DataFrame:
    """``(track_id, plays, listeners)``, copied rows counted once."""
    plays = R.valid_listens(_distinct_deliveries(log.select("source_file", "line_no", "line")))
    return plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def user_distinct_tracks(log: DataFrame) -> DataFrame:
    """``(user_id, tracks, plays)``, copied rows counted once."""
    plays = R.valid_listens(_distinct_deliveries(log.select("source_file", "line_no", "line")))
    return plays.groupBy("user_id").agg(
        F.count_distinct("track_id").alias("tracks"), F.count(F.lit(1)).alias("plays")
    )


def top_tracks_by_listeners(listeners: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, track_id, listeners)``, ties by ascending track id."""
    return top_k(listeners, [F.desc("listeners"), F.asc("track_id")], k).select("rank", "track_id", "listeners")


def daily_listeners(log: DataFrame) -> DataFrame:
    """``(day, track_id, listeners)`` by UTC day of arrival."""
    plays = R.valid_listens(log, keep=[utc_day("received_at").alias("day")])
    return plays.groupBy("day", "track_id").agg(F.count_distinct("user_id").alias("listeners"))


# ----------------------------------------------------------------- weather


def weather_readings(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, station, day, t_max, t_min)``."""
    return R.weather_readings(lines, keep=["source_file", "line_no"])


def weather_malformed_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line, reason)``."""
    return R.weather_malformed(lines, keep=["source_file", "line_no"])


def extreme_days(
    lines: DataFrame, hot: float = 35.0, cold: float = 10.0, one_per_day: bool = False, on_malformed: str = "drop"
) -> DataFrame:
    """``(kind, day, temp)``: hot and cold day events of every reading.

    With ``one_per_day`` only the most extreme value per (kind, day) remains.
    """
    events = R.threshold_events(R.weather_readings(lines, on_malformed=on_malformed), hot=hot, cold=cold)
    return R.most_extreme_per_day(events) if one_per_day else events


def station_temperature_extremes(lines: DataFrame) -> DataFrame:
    """``(station, t_max, t_min, days)`` over each station's well-formed lines,
    copied rows counted once."""
    # Copies are identical rows; a plain distinct removes them.
    readings = R.weather_readings(lines.select("source_file", "line_no", "line").distinct().select("line"))
    return readings.groupBy("station").agg(
        F.max("t_max").alias("t_max"),
        F.min("t_min").alias("t_min"),
        F.count_distinct("day").alias("days"),
    )


def station_monthly_extremes(lines: DataFrame) -> DataFrame:
    """``(station, month, t_max, t_min, days)``: per station and calendar month
    (``yyyymm`` from the date field), the greatest maximum, the least minimum and
    the number of distinct days with a well-formed reading; copied rows count once."""
    readings = R.weather_readings(lines.select("source_file", "line_no", "line").distinct().select("line"))
    return readings.groupBy("station", F.substring("day", 1, 6).alias("month")).agg(
        F.max("t_max").alias("t_max"),
        F.min("t_min").alias("t_min"),
        F.count_distinct("day").alias("days"),
    )


def hot_cold_spells(lines: DataFrame, hot: float = 35.0, cold: float = 10.0) -> DataFrame:
    """``(station, kind, first_day, last_day, days, temp)``: unbroken runs of hot or cold days.

    A date counts once however many readings it has, with the most extreme one; a day
    field that is no calendar date gives none. The runs of a station are found in order
    of date, so a group holds at most one row for each of its dates.
    """
    date = F.when(F.col("day").rlike(r"\A[0-9]{8}\z"), F.regexp_replace("day", r"(....)(..)(..)", "$1-$2-$3").try_cast("date"))
    readings = R.weather_readings(lines).select("station", date.alias("day"), "t_max", "t_min").where("day IS NOT NULL")
    events = R.threshold_events(readings, ["station", "day"], hot, cold)
    most = F.when(F.col("kind") == R.HOT, F.max("temp")).otherwise(F.min("temp"))
    days = events.groupBy("station", "kind", "day").agg(most.alias("temp"))
    # dates of a run are as far apart as their places in the station's list of dates
    place = F.row_number().over(Window.partitionBy("station", "kind").orderBy("day"))
    runs = days.withColumn("start", F.date_sub("day", place)).groupBy("station", "kind", "start")
    return runs.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"), most.alias("temp")
    ).drop("start")


# ------------------------------------------------------------------- sales


def sales_per_country(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """``(country, cnt)``: records per raw country field (header lines included)."""
    return count_by(R.sales_countries(lines, on_malformed=on_malformed), ["country"])


def sales_malformed_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line, fields)`` for lines under eight fields."""
    return (
        R.parse_sales(lines, keep=["source_file", "line_no"])
        .where(F.col("fields") < 8)
        .select("source_file", "line_no", "line", F.col("fields").cast("int").alias("fields"))
    )


def sales_per_country_csv(lines: DataFrame) -> DataFrame:
    """``(country, cnt)`` with the lines read as proper CSV records."""
    return R.csv_sales(lines).groupBy("country").agg(F.count(F.lit(1)).alias("cnt"))


def sales_revenue_per_country(lines: DataFrame) -> DataFrame:
    """``(country, revenue, cnt)`` from CSV records; unreadable prices add no revenue."""
    return R.csv_sales(lines).groupBy("country").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.lit(1)).alias("cnt"),
    )


def top_countries(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, country, cnt)``, ties by country in binary order."""
    return top_k(counts, [F.desc("cnt"), F.asc("country")], k).select("rank", "country", "cnt")


# ------------------------------------------------------------ count files


def count_file_parse(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, key, cnt, valid, line)`` for lines of two or more fields."""
    return (
        R.parse_counts(lines, keep=["source_file", "line_no"])
        .where(F.col("fields") >= 2)
        .select("source_file", "line_no", "key", "cnt", "valid", "line")
    )


def count_file_rejects(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line, reason)``."""
    return R.count_rejects(lines, keep=["source_file", "line_no"])


def top_ten_hashtags(lines: DataFrame, k: int = 10, on_malformed: str = "drop") -> DataFrame:
    """``(hashtag, cnt, line)``: one stored line for each of the ``k`` largest
    distinct counts, the greatest key winning ties.

    Lines under two fields are skipped; a line whose count is not a 32-bit
    integer is skipped too, or stops the job with ``on_malformed="fail"``.
    """
    if on_malformed == "fail":
        parsed = R.parse_counts(lines.select("line")).where(F.col("fields") >= 2)
        valid = R.valid_records(parsed, F.col("valid"), "fail", "count line")
    else:
        valid = R.valid_counts(lines)
    valid = valid.select(F.col("key").alias("hashtag"), "cnt", "line")
    return top_distinct_scores(valid, "hashtag", "cnt", k).select("hashtag", "cnt", "line")
