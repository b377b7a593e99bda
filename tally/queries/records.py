"""Jobs over the record-line tables: ``listen_log``, ``weather_lines``,
``sales_csv`` and ``count_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import records as R
from tally.operators.ordering import with_row_number
from tally.plans import listening as L
from tally.plans import records as P
from tally.plans import sales_table as ST
from tally.session import new_work_dir
from tally.sources import kv_text as KV
from tally.sources.tables import COUNT_LINES, LISTEN_LOG, SALES_CSV, WEATHER_LINES, read_table


def _log(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, LISTEN_LOG, *(cols or ("line",)))


def _weather(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, WEATHER_LINES, *(cols or ("line",)))


def _sales(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, SALES_CSV, *(cols or ("line",)))


def _counts(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, COUNT_LINES, *(cols or ("line",)))


# ----------------------------------------------------------------- listens


def listen_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listen line parsed into user and track ids with a validity flag."""
    return P.listen_records(_log(spark, base_dir, "source_file", "line_no", "received_at", "line"))


def invalid_listen_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of listen lines that are not valid records."""
    return P.invalid_listen_records(_log(spark, base_dir))


def unique_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per track over valid listen lines."""
    return P.unique_listeners(_log(spark, base_dir))


def unique_listeners_unskipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per track over plays that were not skipped."""
    return P.unique_listeners(_log(spark, base_dir), unskipped_only=True)


def approx_unique_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per track (HLL sketches)."""
    return P.approx_unique_listeners(_log(spark, base_dir))


def track_play_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and distinct listeners per track."""
    return P.track_play_counts(_log(spark, base_dir, "source_file", "line_no", "line"))


def user_distinct_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracks and plays per user."""
    return P.user_distinct_tracks(_log(spark, base_dir, "source_file", "line_no", "line"))


def top_tracks_by_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tracks with the most distinct listeners."""
    return P.top_tracks_by_listeners(P.unique_listeners(_log(spark, base_dir)))


def daily_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listeners per track per UTC day of arrival."""
    return P.daily_listeners(_log(spark, base_dir, "received_at", "line"))


def unique_listeners_sorted_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listener counts written as one text file ordered by numeric track id; the
    lines read back with their 1-based position in the file."""
    counts = P.unique_listeners(_log(spark, base_dir))
    lines = counts.select("track_id", KV.kv_line(F.col("track_id").cast("string"), F.col("listeners")).alias("line"))
    out = new_work_dir(spark, "unique_listeners_sorted")
    KV.write_lines(lines, out, order=["track_id"], single_file=True)
    written = spark.read.text(out).select(
        F.col("value").alias("line"),
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return with_row_number(written, ["_file", "_pos"], "row_no").select("row_no", "line")


# ----------------------------------------------------------------- weather


def weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of every well-formed weather line."""
    return P.weather_readings(_weather(spark, base_dir, "source_file", "line_no", "line"))


def weather_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather lines that cannot be parsed; also written to a quarantine folder."""
    bad = P.weather_malformed_lines(_weather(spark, base_dir, "source_file", "line_no", "line"))
    out = new_work_dir(spark, "weather_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot (max above 35 °C) and cold (min below 10 °C) day events."""
    return P.extreme_days(_weather(spark, base_dir))


def extreme_days_one_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most extreme hot and cold value of each day across stations."""
    return P.extreme_days(_weather(spark, base_dir), one_per_day=True)


def station_temperature_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real maximum and minimum temperature of each station."""
    return P.station_temperature_extremes(_weather(spark, base_dir, "source_file", "line_no", "line"))


def station_monthly_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum and minimum temperature of each station per calendar month."""
    return P.station_monthly_extremes(_weather(spark, base_dir, "source_file", "line_no", "line"))


def extreme_days_kv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events written as ``kind day<TAB>temp`` lines, replacing earlier output."""
    events = P.extreme_days(_weather(spark, base_dir))
    key = F.concat_ws(" ", "kind", "day")
    lines = events.select(KV.kv_line(key, KV.java_float_text(F.col("temp"))).alias("line"))
    out = new_work_dir(spark, "extreme_days_kv")
    KV.write_lines(lines, out, mode="overwrite")
    return KV.read_lines(spark, out)


# ------------------------------------------------------------------- sales


def sales_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per raw country field of comma-split sales lines."""
    return P.sales_per_country(_sales(spark, base_dir))


def sales_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with too few fields for the country count."""
    return P.sales_malformed_lines(_sales(spark, base_dir, "source_file", "line_no", "line"))


def sales_per_country_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per trimmed country with lines read as proper CSV."""
    return P.sales_per_country_csv(_sales(spark, base_dir))


def sales_revenue_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total price and records per country from CSV-read sales lines."""
    return P.sales_revenue_per_country(_sales(spark, base_dir))


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries with most sales records."""
    return P.top_countries(P.sales_per_country(_sales(spark, base_dir)))


# ------------------------------------------------------------ count files


def count_file_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ``tag<TAB>count`` lines parsed into typed rows."""
    return P.count_file_parse(_counts(spark, base_dir, "source_file", "line_no", "line"))


def count_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored count lines a ranking cannot use; also written to a quarantine folder."""
    bad = P.count_file_rejects(_counts(spark, base_dir, "source_file", "line_no", "line"))
    out = new_work_dir(spark, "count_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def top_ten_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """From stored counts, one line for each of the ten largest distinct counts."""
    return P.top_ten_hashtags(_counts(spark, base_dir))


# ------------------------------------------------- listeners, spells, sales table


def similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tracks whose listeners overlap most with each track's own."""
    return L.similar_tracks(_log(spark, base_dir))


def track_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten tracks for every user, learned from the play log, that the user hasn't played."""
    log = _log(spark, base_dir, "source_file", "line_no", "line").distinct()
    return L.recommend_tracks(R.valid_listens(log).select("user_id", "track_id"))


def listener_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listeners of each track, and those who came back to it on another day."""
    return L.listener_retention(_log(spark, base_dir, "received_at", "line"))


def hot_cold_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's unbroken runs of hot and of cold days."""
    return P.hot_cold_spells(_weather(spark, base_dir))


def sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales files loaded into a typed table stored by day of sale, read back."""
    table, rejected = new_work_dir(spark, "sales"), new_work_dir(spark, "sales_rejected")
    ST.load_sales(_sales(spark, base_dir, "source_file", "line_no", "line"), table, rejected)
    return ST.read_sales(spark, table).drop("sold_on")
