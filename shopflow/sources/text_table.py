"""The catalog table over headerless comma-delimited landing files.

Files land under one location (in ``dt=YYYY-MM-DD`` folders).  The table is
positional: each line is split at every comma, quotes are ordinary
characters, the text ``\\N`` and empty fields are null, a trailing carriage
return belongs to the line break, and empty lines give no row.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schemas

LINES_DDL = """
CREATE TABLE IF NOT EXISTS {name}_lines (value STRING)
USING text
OPTIONS (lineSep '\\n', recursiveFileLookup 'true')
LOCATION '{location}'
"""
FIELDS_DDL = "CREATE VIEW IF NOT EXISTS {name} AS SELECT {fields} FROM (SELECT {split} AS fields FROM {name}_lines) WHERE fields <> array('')"

#: Text that reads as a number: digits with an optional sign, point and exponent.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def split_line(line: Column) -> Column:
    """The fields of a landing line, without a carriage return at its end."""
    return F.split(F.regexp_replace(line, "\r$", ""), ",", -1)


def field_text(field: Column) -> Column:
    """A field as written; null if it is empty or the text ``\\N``."""
    return F.when((field != "") & (field != "\\N"), field)


def field_number(field: Column) -> Column:
    """A field as a double; null if it is not a number."""
    return F.when(field.rlike(NUMBER), F.trim(field).try_cast("double"))


def register_text_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the table ``name`` over ``location`` if it does not exist, and return it.

    An external table ``<name>_lines`` holds the lines and a view ``name`` their
    typed fields.  Existing ones are left as they are, and the files stay where
    they are: dropping table and view never removes them.
    """
    if "'" in location:
        raise ValueError("location must not contain a single quote")
    number = NUMBER.replace("\\", "\\\\")
    fields = []
    for at, column in enumerate(schemas.TRANSACTION_COLUMNS):
        field = f"get(fields, {at})"
        typed = f"CASE WHEN {field} RLIKE '{number}' THEN try_cast(trim({field}) AS DOUBLE) END" if column == "amount" else f"CASE WHEN {field} NOT IN ('', '\\\\N') THEN {field} END"
        fields.append(f"{typed} AS {column}")
    spark.sql(LINES_DDL.format(name=name, location=location))
    spark.sql(FIELDS_DDL.format(name=name, fields=", ".join(fields), split="split(regexp_replace(value, '\\r$', ''), ',', -1)"))
    return spark.table(name)


def read_landing_files(spark: SparkSession, location: str) -> DataFrame:
    """Every line of every file under ``location`` as ``(file_name, line)``.

    ``file_name`` is the file's path relative to ``location``.  Line breaks
    (``\\n``, ``\\r\\n`` or ``\\r``) are removed; empty lines are kept.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(location)
    path = F.col("_metadata.file_path")
    parsed = urlparse(location)
    root = parsed.path if parsed.scheme else os.path.abspath(location)
    marker = root.rstrip("/") + "/"
    relative = F.substring(path, F.instr(path, marker) + len(marker), F.length(path))
    return lines.select(relative.alias("file_name"), F.col("value").alias("line"))


HEADER_NAMES = sorted(schemas.TRANSACTION_COLUMNS)


def audit_landing_lines(lines: DataFrame) -> DataFrame:
    """Per file: its lines, header lines, lines of the wrong width and unusable amounts.

    ``lines`` holds ``(file_name, line)``.  A trailing carriage return is
    removed first.  A header line holds the six column names in any order.
    Other non-empty lines must split at commas into exactly six fields, and
    their fifth field (the amount) must read as a number.
    """
    fields = split_line(F.col("line"))
    is_header = F.array_sort(fields) == F.array(*[F.lit(n) for n in HEADER_NAMES])
    is_data = ~is_header & (fields != F.array(F.lit("")))
    wrong_width = is_data & (F.size(fields) != 6)
    amount = F.get(fields, 4)
    bad_amount = is_data & (F.size(fields) == 6) & ~F.coalesce(amount.rlike(NUMBER), F.lit(False))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_header).alias("header_lines"),
        F.count_if(wrong_width).alias("wrong_width"),
        F.count_if(bad_amount).alias("bad_amount"),
    )
