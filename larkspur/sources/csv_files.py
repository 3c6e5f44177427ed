"""Delivered CSV files read straight from storage.

Each bronze table's files are read with Spark's CSV reader by position: the
header line is skipped, quotes are ordinary characters, text keeps its
spaces and an empty field is NULL.  Every column is read as text together
with Spark's corrupt-record column, which flags lines with too few or too
many fields; the remaining rules (integers, dates, text length) are the same
as for delivered lines in ``extracts``.  The read is staged to storage before
typing, because pruning columns from a CSV scan stops it from flagging short
and long lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.schemas import BRONZE, FILE_TARGETS
from larkspur.sources.extracts import detailed_reason, column_kind

CORRUPT = "_corrupt_record"


def read_csv_text(spark: SparkSession, path: str, target: str, file_glob: str | None = None) -> DataFrame:
    """Every line of the CSV files under ``path`` for bronze table ``target``:
    its fields as text, the file it came from and the first rule it breaks
    (``reason``, NULL when the line is accepted)."""
    columns = [f.name for f in BRONZE[target].fields]
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField(CORRUPT, T.StringType())]
    )
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", True)
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.csv(path)
    fields = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns])
    kinds = F.array(*[F.lit(column_kind(f.dataType)) for f in BRONZE[target].fields])
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count")).otherwise(detailed_reason(fields, kinds))
    line = F.coalesce(F.col(CORRUPT), F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        line.alias("line"),
        F.lit(target).alias("target_table"),
        *columns,
        reason.alias("reason"),
    )


def typed_csv_rows(staged: DataFrame, target: str) -> DataFrame:
    """Accepted lines of ``target`` in its declared bronze schema."""
    out: list[Column] = []
    for field in BRONZE[target].fields:
        value = F.nullif(F.col(field.name), F.lit(""))
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            value = F.trim(value).try_cast(field.dataType)
        elif isinstance(field.dataType, T.DateType):
            value = F.try_to_date(value, "yyyy-MM-dd")
        elif isinstance(field.dataType, T.TimestampNTZType):
            value = F.try_to_date(value, "yyyy-MM-dd").cast("timestamp_ntz")
        out.append(value.alias(field.name))
    return staged.where(F.col("reason").isNull()).select(*out)


def default_globs() -> dict[str, str]:
    """File name pattern per bronze table: its stem, alone or with a number."""
    return {table: f"{{{stem},{stem}_[0-9]*}}.csv" for stem, table in FILE_TARGETS.items()}
