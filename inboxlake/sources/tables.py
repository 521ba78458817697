"""Table sinks: replace a table with a query result, append to it, or store it to be read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inboxlake.runtime import new_run_dir


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` without de-duplication.

    ``columns`` fixes the column order of the target, as a positional insert would.
    """
    out = df.select(*columns) if columns else df
    out.write.mode("append").parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The plan behind it then never runs again, also not after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
