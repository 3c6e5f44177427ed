"""Intermediate tables on shared storage, for cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larkspur.session import delete_folder, scratch_path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later stages then read files that survive the loss of any executor, and
    nothing upstream is computed again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored._larkspur_folder = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned and nothing will read again."""
    for df in stored:
        delete_folder(df.sparkSession, df._larkspur_folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
