"""CSV readers and writers.

Text is written and read back byte for byte: no trimming, quotes doubled
inside quoted fields (RFC 4180), and line breaks inside quoted fields allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow import schemas

# Options shared by the writer and the reader so that text survives a round trip.
ROUND_TRIP_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Types that inference may give to time-like text; such columns stay text.
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


def read_csv_inferred(spark: SparkSession, path: str, keep_text: tuple[str, ...] = ("timestamp",),
                      multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header, naming columns from it and inferring types over the whole file.

    Columns listed in ``keep_text``, and any column inference would turn into a
    date or timestamp, are read as text so that mixed formats and markers such
    as ``n/a`` survive unchanged.  An empty field is null.

    One task reads each file whole, since a line break may stand inside quotes.
    Pass ``multi_line=False`` for files without such breaks: large ones are then
    split over tasks.
    """
    reader = spark.read.options(**ROUND_TRIP_OPTIONS).option("multiLine", multi_line).option("header", "true")
    inferred = reader.option("inferSchema", "true").option("samplingRatio", "1.0").csv(path).schema
    fields = [
        T.StructField(f.name, T.StringType()) if f.name in keep_text or isinstance(f.dataType, _TEMPORAL) else f
        for f in inferred.fields
    ]
    return reader.schema(T.StructType(fields)).csv(path)


def write_csv(df: DataFrame, path: str, file_rows: int = 1_000_000) -> None:
    """Overwrite ``path`` with the rows of ``df``, each file headed by the column names; nulls become empty fields.

    A file holds at most ``file_rows`` rows: quoted line breaks keep readers
    from splitting a file, so its size is what one task has to read.
    """
    writer = df.write.mode("overwrite").options(**ROUND_TRIP_OPTIONS)
    writer.option("header", "true").option("maxRecordsPerFile", file_rows).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header whose columns are taken by position with ``schema``.

    A field without any text is null; a quoted empty text stays empty.
    ``multi_line`` as in :func:`read_csv_inferred`.
    """
    return (
        spark.read.options(**ROUND_TRIP_OPTIONS)
        .option("multiLine", multi_line)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("nullValue", "\u0001")  # never occurs, else quoted empty text would be null too
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


_NULL_MARKER = "\\N"
_EXPORT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _unmark(c: str) -> Column:
    return F.when(F.col(c) != F.lit(_NULL_MARKER), F.col(c))


def type_export_rows(text_rows: DataFrame) -> DataFrame:
    """Give the dashboard export's text fields their declared types.

    The text ``\\N`` is null in every column.  ``amount`` is the number its
    trimmed text spells (else null); ``transaction_time`` must read exactly
    ``YYYY-MM-DD HH:MM:SS`` and becomes a timestamp without zone (else null).
    All other columns keep their text as written.
    """
    cols = []
    for name in schemas.EXPORT_COLUMNS:
        raw = _unmark(name)
        if name == "amount":
            text = F.trim(raw)
            number = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
            raw = F.when(text.rlike(number), text.try_cast("double"))
        elif name == "transaction_time":
            raw = F.when(raw.rlike(_EXPORT_TIME), raw.try_cast("timestamp_ntz"))
        cols.append(raw.alias(name))
    return text_rows.select(*cols)


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the 17-column dashboard export by position with declared types."""
    return type_export_rows(read_csv_typed(spark, path, schemas.EXPORT_TEXT, multi_line))
