"""Delivered trip CSV files, read line by line from a folder.

Files may differ in their headers: columns are taken by name from each file's own first line, so
files with and without zone ids, or with columns in another order, can lie side by side. Every
line keeps its file and line number, also in files that Spark splits over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabsight.schema import PICKUP, REPORT_COLUMNS, TRIP_COLUMNS, TRIP_FILE_COLUMNS
from cabsight.session import run_dir
from cabsight.sources.csv import is_no_data, typed_lines

SKIPPED = "skipped"


def _name_below(folder: str, path: Column) -> Column:
    """A file's path below ``folder``."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", folder.rstrip("/")) + "/"
    return F.substring(path, F.instr(path, root) + len(root), F.length(path))


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path`` and ``file_name``, the path below ``folder``, of every delivered file there or in
    a subfolder. No file is opened. Empty files are left out, as they may still be on their way."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).load(folder))
    return files.select("path", _name_below(folder, F.col("path")).alias("file_name"))


def _blocks(raw: DataFrame) -> DataFrame:
    """For each block of a file that Spark reads as one: the lines before it, the place of its
    first line, and how the file's header places the trip columns."""
    text = F.regexp_replace("line", r"\r$", "")
    # Few lines name the pickup column, so the list of them stays short.
    named = F.collect_set(F.when(F.col("line").contains(PICKUP), F.struct("_at", text.alias("text"))))
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"), F.array_min(named).alias("named"))
    whole_file = Window.partitionBy("_path")
    before = whole_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first_line = F.when((F.col("_block") == 0) & (F.col("named._at") == F.col("_first")), F.col("named.text"))
    blocks = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
                           F.max(first_line).over(whole_file).alias("header"))
    names = F.transform(F.split("header", ","), lambda name: F.btrim(name, F.lit(' "')))
    known = F.array(*map(F.lit, TRIP_COLUMNS))
    needed = F.array(*map(F.lit, REPORT_COLUMNS))
    good = ((F.size(F.array_except("names", known)) == 0) & (F.size(F.array_except(needed, F.col("names"))) == 0)
            & (F.size(F.array_distinct("names")) == F.size("names")))
    places = F.array(*[F.nullif(F.array_position("names", name), F.lit(0)).cast("int") for name in TRIP_FILE_COLUMNS])
    return blocks.withColumn("names", names).select(
        "_path", "_block", "_first", "_before", F.when(good, F.col("header")).alias("_header"),
        F.when(good, F.size("names")).alias("_width"), F.when(good, places).alias("_places"))


def read_delivered_lines(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Every line of the trip CSV files at ``paths`` below ``folder``, parsed by its file's header.

    Columns: ``file_name``, ``line_no`` (from 1), ``line`` (as delivered, NULL where accepted),
    the 21 trip columns and ``status``. Blank lines, comments and lines equal to the header are
    ``skipped``. Lines without the header's number of fields, or with a field that does not
    parse, are ``rejected``. Columns that a file lacks are NULL. A first line with an unknown
    column, a repeated one, or not all that the reports need is no header, and all data lines of
    such a file are ``rejected``.

    Lines are numbered without a sort: a first pass counts the lines of each block, and a line's
    number is its place in its block after the blocks before. The parsed lines are written to
    the shared folder, so that their several uses parse them once.
    """
    # Characters that would make a path a pattern are taken as they are.
    exact = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    raw = spark.read.option("lineSep", "\n").text(exact).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    work = run_dir(spark, "delivered_lines")
    _blocks(raw).write.parquet(f"{work}/blocks")
    placed = raw.join(spark.read.parquet(f"{work}/blocks"), ["_path", "_block"])
    text = F.regexp_replace("line", r"\r$", "")
    data = placed.select(
        # The reader gives paths as encoded addresses, in which a plus sign stands for itself.
        _name_below(folder, F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))).alias("file_name"),
        (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "line",
        (is_no_data(text) | F.coalesce(text == F.col("_header"), F.lit(False))).alias("_skip"),
        F.split(text, ",", -1).alias("_fields"), "_width", "_places")
    fields = {name: F.get(F.col("_fields"), F.get("_places", F.lit(i)) - 1) for i, name in enumerate(TRIP_FILE_COLUMNS)}
    parsed = typed_lines(data, ("file_name", "line_no", "line", "_skip"), F.size("_fields") == F.col("_width"), fields)
    lines = parsed.withColumn("status", F.when(F.col("_skip"), SKIPPED).otherwise(F.col("status"))).drop("_skip")
    lines.write.partitionBy("status").parquet(f"{work}/lines")
    return spark.read.schema(lines.schema).parquet(f"{work}/lines")
