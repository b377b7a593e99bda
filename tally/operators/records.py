"""Record parsers and record-level operators for listen logs, weather lines, sales
lines and stored count files. All are projections and filters: one scan, no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import records as R

HOT = "Hot Day"
COLD = "Cold Day"


def valid_records(df: DataFrame, predicate: Column, on_malformed: str = "drop", what: str = "record") -> DataFrame:
    """Rows satisfying ``predicate``.

    ``on_malformed="drop"`` skips the others; ``"fail"`` stops the job with an
    error naming the first bad row found (``raise_error`` inside the filter, so
    the check runs in the same pass as the job).
    """
    if on_malformed == "drop":
        return df.where(predicate)
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    ok = F.coalesce(predicate, F.lit(False))
    check = F.when(~ok, F.raise_error(F.lit(f"malformed {what}"))).cast("boolean")
    return df.where(F.coalesce(check, ok))


def _keep_parsed(staged: DataFrame, parsed, cond: str) -> DataFrame:
    """Rows of ``staged`` whose parsed struct satisfies field ``cond``, expanded.

    Written as a generator over a one-element array rather than a filter, so the
    optimiser cannot push the condition below the staged projection and parse
    every line twice.
    """
    others = [c for c in staged.columns if not c.startswith("_")]
    return staged.select(*others, F.inline(F.filter(F.array(parsed), lambda s: s[cond])))


def parse_listens(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Add ``user_id``, ``track_id`` (null unless valid), ``valid`` and ``skipped``."""
    staged = df.select(*keep, R.split_fields(line_col, "|").alias("_f"))
    parsed = staged.select(*[c for c in staged.columns if c != "_f"], R.listen_fields("_f").alias("_l"))
    return parsed.select(*[c for c in parsed.columns if c != "_l"], "_l.*")


def valid_listens(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``(…keep, user_id, track_id, skipped)`` for valid listen lines only."""
    staged = df.select(*keep, R.split_fields(line_col, "|").alias("_f"))
    return _keep_parsed(staged, R.listen_fields("_f"), "valid").drop("valid")


def parse_weather(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Add ``status``, ``station``, ``day``, ``t_max``, ``t_min``."""
    staged = df.select(*keep, line_col, R.weather_texts(line_col).alias("_t"))
    parsed = staged.select(*[c for c in staged.columns if c != "_t"], R.weather_fields("_t").alias("_w"))
    return parsed.select(*[c for c in parsed.columns if c != "_w"], "_w.*")


def weather_readings(
    df: DataFrame, line_col: str = "line", keep: Sequence[str] = (), on_malformed: str = "drop"
) -> DataFrame:
    """Well-formed readings ``(…keep, station, day, t_max, t_min)``; missing values null.

    Empty lines are skipped; ``on_malformed="fail"`` stops at the first short or
    non-numeric line instead of skipping it.
    """
    if on_malformed == "fail":
        parsed = valid_records(
            parse_weather(df, line_col, keep).where(F.col("status") != "empty"),
            F.col("status") == "ok",
            "fail",
            "weather line",
        )
        return parsed.select(*keep, "station", "day", "t_max", "t_min")
    staged = df.select(*keep, R.weather_texts(line_col).alias("_t"))
    parsed = R.weather_fields("_t")
    ok = F.struct(*[parsed[c].alias(c) for c in ("station", "day", "t_max", "t_min")], (parsed["status"] == "ok").alias("_ok"))
    return _keep_parsed(staged, ok, "_ok").drop("_ok")


def weather_malformed(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Non-empty lines that cannot be read, with ``reason`` 'short' or 'not_number'."""
    return (
        parse_weather(df, line_col, keep)
        .where(F.col("status").isin("short", "not_number"))
        .select(*keep, line_col, F.col("status").alias("reason"))
    )


def threshold_events(
    readings: DataFrame, keys: Sequence[str] = ("day",), hot: float = 35.0, cold: float = 10.0
) -> DataFrame:
    """``(kind, …keys, temp)``: a hot event when t_max > hot, a cold one when
    t_min < cold. A reading gives 0, 1 or 2 rows; nulls give none."""
    hot_c = F.lit(hot).cast("float")
    cold_c = F.lit(cold).cast("float")
    both = F.array(
        F.struct(F.lit(HOT).alias("kind"), F.col("t_max").alias("temp"), (F.col("t_max") > hot_c).alias("_k")),
        F.struct(F.lit(COLD).alias("kind"), F.col("t_min").alias("temp"), (F.col("t_min") < cold_c).alias("_k")),
    )
    fired = F.filter(both, lambda s: F.coalesce(s["_k"], F.lit(False)))
    return readings.select(*keys, F.inline(fired)).select("kind", *keys, "temp")


def most_extreme_per_day(events: DataFrame) -> DataFrame:
    """One row per (kind, day): the greatest hot value, the least cold value."""
    return events.groupBy("kind", "day").agg(
        F.when(F.col("kind") == HOT, F.max("temp")).otherwise(F.min("temp")).alias("temp")
    )


def parse_sales(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Add ``fields`` (after trailing empty fields are dropped) and ``country``."""
    staged = df.select(*keep, line_col, R.split_fields(line_col, ",").alias("_f"))
    parsed = staged.select(*[c for c in staged.columns if c != "_f"], R.sales_fields("_f").alias("_s"))
    return parsed.select(*[c for c in parsed.columns if c != "_s"], "_s.*")


def sales_countries(df: DataFrame, line_col: str = "line", on_malformed: str = "drop") -> DataFrame:
    """``(country)`` for every sales line with at least eight fields.

    ``on_malformed="fail"`` stops at the first shorter line instead of skipping it.
    """
    if on_malformed == "fail":
        parsed = parse_sales(df, line_col)
        return valid_records(parsed, F.col("fields") >= 8, "fail", "sales line").select("country")
    staged = df.select(R.split_fields(line_col, ",").alias("_f"))
    parsed = R.sales_fields("_f")
    return _keep_parsed(staged, F.struct(parsed["country"].alias("country"), (parsed["fields"] >= 8).alias("_ok")), "_ok").select("country")


def csv_sales(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(country, price)`` of proper CSV records: header and empty lines and
    records under eight fields dropped; country trimmed, empty as null; price is
    field 3 without thousands commas as a decimal integer, else null."""
    f = R.csv_fields(line_col)
    recs = df.where(F.col(line_col) != "").select(f.alias("_f"))
    recs = recs.where((F.size("_f") >= 8) & (R.field(F.col("_f"), 1) != "Transaction_date"))
    country = F.regexp_replace(R.field(F.col("_f"), 8), r"\A\s+|\s+\z", "")
    price_txt = F.replace(R.field(F.col("_f"), 3), F.lit(","), F.lit(""))
    price = F.when(price_txt.rlike(r"\A[+-]?[0-9]+\z"), price_txt.try_cast("long"))
    return recs.select(F.when(country != "", country).alias("country"), price.alias("price"))


def parse_counts(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Add ``fields``, ``key``, ``cnt`` and ``valid`` of stored count lines."""
    staged = df.select(*keep, line_col, R.split_fields(line_col, "\t").alias("_f"))
    parsed = staged.select(*[c for c in staged.columns if c != "_f"], R.count_fields("_f").alias("_c"))
    return parsed.select(*[c for c in parsed.columns if c != "_c"], "_c.*")


def valid_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, key, cnt)`` of count lines a ranking can use."""
    staged = df.select(line_col, R.split_fields(line_col, "\t").alias("_f"))
    parsed = R.count_fields("_f")
    return _keep_parsed(
        staged, F.struct(parsed["key"].alias("key"), parsed["cnt"].alias("cnt"), parsed["valid"].alias("_ok")), "_ok"
    ).drop("_ok")


def count_rejects(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Count lines a ranking cannot use: ``reason`` 'short' or 'bad_count'."""
    parsed = parse_counts(df, line_col, keep)
    reason = F.when(F.col("fields") < 2, F.lit("short")).when(~F.col("valid"), F.lit("bad_count"))
    return parsed.select(*keep, line_col, reason.alias("reason")).where(F.col("reason").isNotNull())
