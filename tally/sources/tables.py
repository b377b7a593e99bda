"""Readers for the raw-input tables the text jobs consume.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers select
only the columns a job needs so that column pruning reaches the Parquet scan.

========================  =====================================================
table                     columns
========================  =====================================================
``posts``                 post_id, author_id, thread_id, posted_at, ingested_at,
                          lang, source, text (nullable)
``listen_log``            source_file, line_no, line, received_at
``text_lines``            source_file, line_no, line
``weather_lines``         source_file, line_no, line
``sales_csv``             source_file, line_no, line
``count_lines``           source_file, line_no, line
``lexicon_lines``         list_name, line_no, line
``skip_patterns``         line_no, pattern
========================  =====================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "posts"
LISTEN_LOG = "listen_log"
TEXT_LINES = "text_lines"
WEATHER_LINES = "weather_lines"
SALES_CSV = "sales_csv"
COUNT_LINES = "count_lines"
LEXICON_LINES = "lexicon_lines"
SKIP_PATTERNS = "skip_patterns"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally projecting ``columns`` right at the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
