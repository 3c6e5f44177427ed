"""Tables published by name, all of them switched to new contents at once.

SQL users read one view per table.  These views never change: each takes its
rows from a single release view, which names the stored files of all tables.
Publishing replaces that one view, and a query looks it up once however many
tables it joins, so no query mixes the tables of two releases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession


def publish_tables(spark: SparkSession, release: str, paths: Mapping[str, Sequence[str]], prefix: str = "") -> None:
    """Show the Parquet folders ``paths`` to all sessions as views of the current database.

    ``release`` names the view that holds the switch; each table becomes the
    view ``prefix`` + table name.  The table views are only defined where the
    release is new to them, after the switch, so readers never see one without data.
    """
    branches = []
    for table, folders in paths.items():
        # A table's rows travel as one struct; Spark drops the other branches when a view asks for its own.
        columns = ", ".join(f"{'struct(*)' if name == table else 'NULL'} AS `{name}`" for name in paths)
        branches += [f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders]
    spark.sql(f"CREATE OR REPLACE VIEW `{release}` AS {' UNION ALL '.join(branches)}")
    for table in paths:
        if not _reads(spark, prefix + table, release):
            spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{table}` AS SELECT `{table}`.* FROM `{release}` WHERE `{table}` IS NOT NULL")


def _reads(spark: SparkSession, view: str, release: str) -> bool:
    """Whether ``view`` exists and takes its rows from ``release``."""
    if not spark.catalog.tableExists(f"`{view}`"):
        return False
    text = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED `{view}`").collect()}.get("View Text", "")
    return f"FROM `{release}` " in text
