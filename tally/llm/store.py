"""Written intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Cuts the lineage and fixes the values of expressions that depend on how the
    input was split, so every later use sees the same rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
