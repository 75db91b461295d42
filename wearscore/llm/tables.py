"""Intermediate tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearscore.streaming.state import new_state_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs only the tasks that were running,
    and nothing upstream is computed twice.
    """
    path = new_state_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
