"""Trip CSV input: a file reader and a line-level parser with a quarantine.

``read_trips_csv`` reads well-formed files with Spark's CSV source.
``parse_trip_lines`` handles raw delivered files held as one row per line:
it skips blank, comment and header lines, splits and type-checks every field
with built-in expressions, and returns accepted rows and rejected lines apart,
so one bad line never fails or silently corrupts a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.schema import REPORT_COLUMNS, TRIP_COLUMNS, TRIP_FILE_HEADER, column_type

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def header_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of the trip CSV files at ``path``: the columns that their header names, in its
    order, each with the type it has in every trip table. Only a header line is read. A header
    with unknown names, or without a column that the reports need, raises ValueError."""
    names = spark.read.option("header", True).csv(path).columns
    wrong = sorted(set(names) - set(TRIP_COLUMNS) | set(REPORT_COLUMNS) - set(names))
    if wrong:
        raise ValueError(f"unknown or missing columns in the trip files at {path}: {wrong}")
    return T.StructType([T.StructField(n, column_type(n)) for n in names])


def read_trips_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = "header",
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Read trip CSV files that have a header line.

    By default the schema follows the header (see :func:`header_schema`), so files with and
    without ``trip_id`` or zone ids can be read. With this or a given schema no inference pass
    is made, and ``enforceSchema=False`` makes Spark check each file's header against the
    schema's column names instead of binding columns by position. With
    ``schema=None`` types are inferred from the values, which scans the input
    once more. Timestamps follow ``timestamp_format``.
    """
    reader = (spark.read.option("header", True)
              .option("timestampFormat", timestamp_format)
              .option("timestampNTZFormat", timestamp_format)
              .option("mode", "PERMISSIVE"))
    if schema == "header":
        schema = header_schema(spark, path)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


# Text shapes a field must have to parse as its column's type.
_INT_SHAPE = r"^[+-]?[0-9]+$"
_DOUBLE_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ACCEPTED, REJECTED = "accepted", "rejected"
# Blanks and double quotes stripped from both ends of a field.
_FIELD_WRAP = ' \t\n\r\f\u000b"'


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def _parse_field(text: Column, dtype: T.DataType) -> Column:
    """Value of one non-empty field, NULL when it does not parse as ``dtype``."""
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(_INT_SHAPE), text.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return (F.when(F.lower(text) == "nan", F.lit(float("nan")))
                .when(text.rlike(_DOUBLE_SHAPE), text.try_cast("double")))
    if isinstance(dtype, T.TimestampNTZType):
        # make_timestamp would roll a 60th second into the next minute.
        real = text.rlike(_TS_SHAPE) & (_digits(text, 18, 2) < 60)
        return F.when(real, F.try_make_timestamp_ntz(
            _digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2),
            _digits(text, 12, 2), _digits(text, 15, 2),
            F.substring(text, 18, 2).cast(T.DecimalType(8, 6))))
    return text


def is_no_data(text: Column) -> Column:
    """Whether a line is blank or a comment."""
    return text.rlike(r"^\s*$") | text.startswith("#")


def typed_lines(data: DataFrame, keep: Sequence[str], complete: Column,
                fields: Mapping[str, Column]) -> DataFrame:
    """The ``keep`` columns of ``data``, a typed column for each of ``fields``, and ``status``.

    Each field loses surrounding blanks and double quotes; an empty one is NULL. A line is
    accepted when it is ``complete`` and every non-empty field parses as its column's type.
    """
    # Separate projections keep each step's expressions small and evaluate
    # each one once: strip the fields, blank to NULL, parse, then check that
    # every non-empty field parsed.
    stripped = data.select(*keep, complete.alias("_complete"),
                           *[F.btrim(text, F.lit(_FIELD_WRAP)).alias(f"_r_{name}") for name, text in fields.items()])
    cleaned = stripped.select(*keep, "_complete", *[
        F.when(F.col(f"_r_{name}") != "", F.col(f"_r_{name}")).alias(f"_f_{name}") for name in fields])
    parsed = cleaned.select("*", *[_parse_field(F.col(f"_f_{name}"), column_type(name)).alias(name) for name in fields])
    all_ok = F.col("_complete")
    for name in fields:
        all_ok = all_ok & (F.col(f"_f_{name}").isNull() | F.col(name).isNotNull())
    return parsed.select(*keep, *fields, F.when(F.coalesce(all_ok, F.lit(False)), F.lit(ACCEPTED))
                         .otherwise(F.lit(REJECTED)).alias("status"))


@dataclass
class ParsedLines:
    """Result of :func:`parse_trip_lines`.

    ``lines`` holds every data line once with its parsed columns and a
    ``status`` of ``accepted`` or ``rejected``; writing it partitioned by status
    parses each line once. ``accepted`` and ``rejected`` are its two halves.
    """

    lines: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    file_headers: DataFrame


def parse_trip_lines(lines: DataFrame, header: str = TRIP_FILE_HEADER) -> ParsedLines:
    """Parse raw trip file lines (file_name, line_no, line) into typed rows.

    A trailing carriage return is dropped. Blank lines, lines starting with
    ``#`` and lines equal to the header are skipped. A data line is split on
    commas; each field loses surrounding blanks and double quotes, and an empty
    field is NULL. A line is accepted when it has exactly the header's fields
    and every non-empty field parses; every other line is rejected unchanged.
    Copies of one physical line (same file_name and line_no) count once.

    ``file_headers`` lists each file with ``header_ok``, whether its first line
    is the expected header.
    """
    columns = header.split(",")
    lines = lines.dropDuplicates(["file_name", "line_no", "line"])
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    data = lines.where(~(is_no_data(text) | (text == F.lit(header)))).withColumn("_fields", F.split(text, ",", -1))
    checked = typed_lines(data, ("file_name", "line_no", "line"), F.size("_fields") == len(columns),
                          {name: F.get(F.col("_fields"), i) for i, name in enumerate(columns)})

    accepted = checked.where(F.col("status") == ACCEPTED).select("file_name", "line_no", *columns)
    rejected = checked.where(F.col("status") == REJECTED).select("file_name", "line_no", "line")
    file_headers = (lines.groupBy("file_name")
                    .agg(F.min_by(text, F.col("line_no")).alias("first_line"))
                    .select("file_name", (F.col("first_line") == F.lit(header)).alias("header_ok")))
    return ParsedLines(checked, accepted, rejected, file_headers)

