"""Raw sales files loaded into a typed table stored by day of sale, bad lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import records as R

COLUMNS = [
    "sold_at", "product", "price", "payment_type", "name", "city", "state", "country", "account_created", "last_login",
    "latitude", "longitude",
]
SCHEMA = """source_file string, line_no bigint, sold_at timestamp, product string, price bigint, payment_type string,
    name string, city string, state string, country string, account_created timestamp, last_login timestamp,
    latitude double, longitude double, sold_on date"""
TIME = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})\z"
WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def sale_time(text: Column) -> Column:
    """A UTC timestamp from ``month/day/year hour:minute``, two-digit years as 20yy; null if there is no such time."""
    part = lambda i: F.regexp_extract(text, TIME, i).try_cast("int")
    year = F.when(F.length(F.regexp_extract(text, TIME, 3)) == 2, part(3) + 2000).otherwise(part(3))
    return F.try_make_timestamp(year, part(1), part(2), part(4), part(5), F.lit(0), F.lit("UTC"))


def _typed(name: str, text: Column) -> Column:
    if name in ("sold_at", "account_created", "last_login"):
        return sale_time(text)
    if name == "price":
        text = F.replace(text, F.lit(","), F.lit(""))
        return F.when(text.rlike(WHOLE), text.try_cast("long"))
    if name in ("latitude", "longitude"):
        return F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return text


def parse_sales_records(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line, reason, record)`` for each distinct line that is neither empty nor a header.

    ``reason`` is ``'short'`` for under eight fields, ``'quote'`` for a field whose quote
    isn't closed, else null; ``record`` holds the typed fields.
    """
    rows = lines.select("source_file", "line_no", "line").distinct().where("line != ''")
    rows = rows.select("*", R.csv_fields("line").alias("fields"), F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(R.CSV_FIELD), 0).alias("raw"))
    rows = rows.where(F.get("fields", F.lit(0)) != "Transaction_date")
    # a field that opens with a quote is read as a plain one only if the quote is never closed
    unclosed = F.exists("raw", lambda f: F.startswith(f, F.lit(',"')) & ~f.rlike(r'\A,"[^"]*+(?:""[^"]*+)*+"\z'))
    texts = F.transform("fields", lambda f: F.nullif(F.regexp_replace(f, r"\A\s+|\s+\z", ""), F.lit("")))
    rows = rows.select(
        "source_file", "line_no", "line",
        F.when(unclosed, "quote").when(F.size("fields") < 8, "short").alias("reason"), texts.alias("texts"),
    )
    fields = [_typed(name, F.get("texts", F.lit(i))).alias(name) for i, name in enumerate(COLUMNS)]
    return rows.select("source_file", "line_no", "line", "reason", F.struct(*fields).alias("record"))


def load_sales(lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the sales as a Parquet table with a folder for each UTC day of sale, and the bad lines as another table.

    Sales without a readable time get a folder of their own. Neither folder may exist yet.
    """
    parsed = parse_sales_records(lines)
    parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason").write.parquet(quarantine_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("sold_at") / 86_400_000_000).cast("int"))
    sales = parsed.where("reason IS NULL").select("source_file", "line_no", "record.*").withColumn("sold_on", day)
    # few files for each day, but a day with very many sales is still split
    sales.hint("rebalance", "sold_on").write.partitionBy("sold_on").parquet(table_dir)


def read_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored sales; a filter on ``sold_on`` opens only the folders of those days."""
    return spark.read.schema(SCHEMA).parquet(table_dir)
