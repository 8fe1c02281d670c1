"""Comma-separated text for other systems, and back, without loss.

Line breaks and backslashes inside a text are written as ``\\n``, ``\\r`` and
``\\\\``, and a null text as ``\\N``.  So every line is one row, and Spark can split
large files among tasks when it reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyspark.sources.tables import read_csv_typed

OPTIONS = {"dateFormat": "yyyy/MM/dd", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NULL_TEXT = "\\N"
#: Backslashes in pairs before an escape belong to the text.
PAIRS = r"(?<!\\)((?:\\\\)*)"


def escaped(text: Column) -> Column:
    plain = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    lines = F.replace(F.replace(plain, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.coalesce(lines, F.lit(NULL_TEXT))


def unescaped(text: Column) -> Column:
    lines = F.regexp_replace(F.regexp_replace(text, PAIRS + r"\\n", "$1\n"), PAIRS + r"\\r", "$1\r")
    # An empty field is an empty text here, since null has a mark of its own.
    return F.when(text.isNull(), "").when(text != NULL_TEXT, F.replace(lines, F.lit("\\\\"), F.lit("\\")))


def _texts(schema: StructType, change) -> list[Column]:
    return [change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema]


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` with a header line and dates as YYYY/MM/DD."""
    df.select(*_texts(df.schema, escaped)).write.options(header=True, escape='"', **OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_text`` wrote, under the types that ``schema`` declares."""
    return read_csv_typed(spark, path, schema, **OPTIONS).select(*_texts(schema, unescaped))


def exchange_as_text(df: DataFrame, path: str) -> DataFrame:
    write_text(df, path)
    return read_text(df.sparkSession, path, df.schema)
