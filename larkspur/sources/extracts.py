"""Delivered CSV extract files, one row per physical line.

A delivery is one (file_name, received_at) pair; only the latest delivery of
each file name counts.  The last path segment, without ``.csv`` and any
``_<digits>`` suffix, names the bronze table the file feeds.  Line 1 is the
header.  A line loses one trailing CR and is split on every comma (quotes are
ordinary characters); an empty field is NULL.  A line is rejected for the
first rule it fails, in this order:

``field_count``  field count differs from the table's column count
``bad_integer``  an integer field, outer spaces ignored, is not a decimal
                 integer that fits its type
``bad_date``     a date or timestamp field is not a valid yyyy-MM-dd
``too_long``     a text field exceeds 50 characters

All targets are parsed in one projection, so the delivered lines are read
once whatever the number of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.joins import keyed_join
from larkspur.schemas import BRONZE, FILE_TARGETS, MAX_TEXT_LENGTH

_INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def target_table(file_name: Column | str) -> Column:
    """Bronze table fed by a delivered file, or NULL for unknown files.

    The stem is the last path segment without ``.csv`` and one ``_<digits>``
    suffix; a map lookup names the table.  Only plain string functions and a
    short end-anchored pattern are used, so the expression stays cheap even
    where the optimizer copies it onto every line.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    segment = F.substring_index(name, "/", -1)
    without_csv = F.when(
        segment.endswith(".csv"), F.substring(segment, F.lit(1), F.length(segment) - F.lit(4))
    ).otherwise(segment)
    stem = F.regexp_replace(without_csv, r"_[0-9]+$", "")
    targets = F.create_map(*[F.lit(v) for pair in FILE_TARGETS.items() for v in pair])
    return F.try_element_at(targets, stem)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, received_at, target_table) of the latest delivery of every
    file name; target_table is NULL for files of no known table.

    One row per file, reduced by partial aggregation, so the result grows
    with the number of files, not lines; the target is derived once per file.
    """
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return latest.withColumn("target_table", target_table("file_name"))


def lines_of(lines: DataFrame, table: str) -> DataFrame:
    """Lines of the files that feed bronze table ``table``, with its name as
    ``target_table``.  The file name test is a plain string match on the last
    path segment, cheaper than the full target derivation."""
    stems = [name for name, t in FILE_TARGETS.items() if t == table]
    segment = F.substring_index(F.col("file_name"), "/", -1)
    cond = F.lit(False)
    for stem in stems:
        cond = cond | segment.startswith(stem)
    narrowed = lines.where(cond)
    return narrowed.where(target_table("file_name") == F.lit(table)).withColumn("target_table", F.lit(table))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file of a known table, with its
    ``target_table``."""
    latest = latest_deliveries(lines).select(
        F.col("file_name").alias("__lf"), F.col("received_at").alias("__lr"), "target_table"
    )
    base = [c for c in lines.columns if c != "target_table"]
    joined = keyed_join(lines.select(*base), latest, "file_name", "__lf", "inner",
                        extra=F.col("received_at") == F.col("__lr"))
    # Filtering after the join keeps the target derivation on the per-file
    # side; a filter there would be copied onto every line by the optimizer.
    return joined.where(F.col("target_table").isNotNull()).select(*base, "target_table")


def _split(line: Column) -> Column:
    """Fields of a line: one trailing CR dropped, split on every comma."""
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.split(body, ",", -1)


def _field(i: int) -> Column:
    """Field ``i`` of the split line; an empty field is NULL."""
    return F.nullif(F.get(F.col("__fields"), i), F.lit(""))


def _as_int(value: Column, data_type: T.DataType) -> Column:
    """The integer a field holds, or NULL.  The pattern test comes first:
    converting text that is not a number is far slower than matching it."""
    return F.when(value.rlike(_INT_PATTERN), F.trim(value).try_cast(data_type))


def _as_date(value: Column) -> Column:
    """The date a yyyy-MM-dd field holds, or NULL."""
    return F.when(value.rlike(_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))


def column_kind(data_type: T.DataType) -> str:
    """Field kind letter: I int, L bigint, D date or timestamp, S text."""
    if isinstance(data_type, T.IntegerType):
        return "I"
    if isinstance(data_type, T.LongType):
        return "L"
    if isinstance(data_type, (T.DateType, T.TimestampNTZType)):
        return "D"
    return "S"


def _kinds_by_target() -> Column:
    """Map from bronze table to the kind letters of its columns, in order."""
    pairs = []
    for target, schema in BRONZE.items():
        pairs += [F.lit(target), F.array(*[F.lit(column_kind(f.dataType)) for f in schema.fields])]
    return F.create_map(*pairs)


def detailed_reason(fields: Column, kinds: Column) -> Column:
    """The first rule a line breaks, from its fields and its table's column
    kinds.  Written once for all tables with array functions, so the
    expression stays small; it only runs for lines the fast path rejects."""
    n = F.size(kinds)
    positions = F.sequence(F.lit(1), n)

    def value(i: Column) -> Column:
        return F.element_at(fields, i)

    def kind(i: Column) -> Column:
        return F.element_at(kinds, i)

    def present(i: Column) -> Column:
        return value(i) != F.lit("")

    def bad_int(i: Column) -> Column:
        v = value(i)
        as_type = F.when(kind(i) == F.lit("I"), F.trim(v).try_cast("int").cast("long")).otherwise(
            F.trim(v).try_cast("long")
        )
        converted = F.when(v.rlike(_INT_PATTERN), as_type)
        return kind(i).isin("I", "L") & present(i) & converted.isNull()

    def bad_date(i: Column) -> Column:
        v = value(i)
        return (kind(i) == F.lit("D")) & present(i) & _as_date(v).isNull()

    def too_long(i: Column) -> Column:
        return (kind(i) == F.lit("S")) & (F.length(value(i)) > F.lit(MAX_TEXT_LENGTH))

    return (
        F.when(F.size(fields) != n, F.lit("field_count"))
        .when(F.exists(positions, bad_int), F.lit("bad_integer"))
        .when(F.exists(positions, bad_date), F.lit("bad_date"))
        .when(F.exists(positions, too_long), F.lit("too_long"))
        .otherwise(F.lit(None).cast("string"))
    )


def _line_pattern(target: str) -> str:
    """A pattern that a line of ``target`` matches when every field is well
    formed: right field count, integers short enough to fit their type, dates
    shaped yyyy-MM-dd and text of at most 50 characters."""
    parts = []
    for field in BRONZE[target].fields:
        if isinstance(field.dataType, T.IntegerType):
            parts.append(r"( *[+-]?[0-9]{1,9} *)?")
        elif isinstance(field.dataType, T.LongType):
            parts.append(r"( *[+-]?[0-9]{1,18} *)?")
        elif isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
            parts.append(r"([0-9]{4}-[0-9]{2}-[0-9]{2})?")
        else:
            parts.append("[^,]{0,%d}" % MAX_TEXT_LENGTH)
    return "^" + ",".join(parts) + r"\z"


def _dates_valid(target: str) -> Column:
    """True when every present date field of a well-formed line is a real date."""
    ok = F.lit(True)
    for i, field in enumerate(BRONZE[target].fields):
        if isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
            value = _field(i)
            ok = ok & (value.isNull() | F.try_to_date(value, "yyyy-MM-dd").isNotNull())
    return ok


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split data lines of known files into fields and find each line's reason.

    Returns file_name, received_at, line_no, line (raw), target_table and
    reason (NULL when the line is accepted).  Header lines and files of unknown tables are dropped.
    """
    body = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line")
    )
    target = F.col("target_table") if "target_table" in lines.columns else target_table("file_name")
    staged = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        target.alias("target_table"),
        body.alias("__body"),
    ).where(F.col("target_table").isNotNull())
    staged = staged.withColumn("__fields", F.split("__body", ",", -1))
    # Fast path: one pattern over the whole line (plus a calendar check of
    # its dates) accepts almost every line; only lines it rejects go through
    # the rules one by one.
    well_formed = None
    for target in BRONZE:
        check = F.col("__body").rlike(_line_pattern(target)) & _dates_valid(target)
        is_target = F.col("target_table") == F.lit(target)
        well_formed = F.when(is_target, check) if well_formed is None else well_formed.when(is_target, check)
    kinds = F.try_element_at(_kinds_by_target(), F.col("target_table"))
    reason = F.when(well_formed, F.lit(None).cast("string")).otherwise(
        detailed_reason(F.col("__fields"), kinds)
    )
    return staged.withColumn("reason", reason).drop("__body", "__fields")


def typed_rows(parsed: DataFrame, target: str, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines of ``target`` as rows of its declared bronze schema,
    preceded by the ``keep`` columns of the parsed lines (such as file_name)."""
    cols = []
    for i, field in enumerate(BRONZE[target].fields):
        value = _field(i)
        # Values of accepted lines are valid already; the try_ forms stay safe
        # if the optimizer evaluates them before the filter.
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            typed = F.trim(value).try_cast(field.dataType)
        elif isinstance(field.dataType, T.DateType):
            typed = F.try_to_date(value, "yyyy-MM-dd")
        elif isinstance(field.dataType, T.TimestampNTZType):
            typed = F.try_to_date(value, "yyyy-MM-dd").cast("timestamp_ntz")
        else:
            typed = value
        cols.append(typed.alias(field.name))
    rows = parsed.where((F.col("target_table") == F.lit(target)) & F.col("reason").isNull())
    return rows.withColumn("__fields", _split(F.col("line"))).select(*(keep or []), *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their table and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "received_at", "line_no", "line", "target_table", "reason"
    )
