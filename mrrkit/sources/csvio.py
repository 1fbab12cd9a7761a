"""CSV in and out: reading a users export and exporting marts for spreadsheets.

Exports write numbers as the shortest decimal text of the value rounded to
cents (``95.82``, ``100``, ``-5.5``, ``0``) and dates as ``dd-MM-yyyy``.
Imports use a declared schema, RFC 4180 quoting (a quote inside a field is
doubled) and keep rows that fail to parse, so they can be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.sources.schemas import USERS_TEXT_SCHEMA
from mrrkit.sources.tables import write_table

CORRUPT_COLUMN = "_corrupt_record"
EXPORT_DATE_FORMAT = "dd-MM-yyyy"


def amount_text(col: Column | str) -> Column:
    """An amount as text rounded to cents without trailing zeros or a trailing point."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = c.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, keep_corrupt: bool = True) -> DataFrame:
    """Read CSV with a header under a declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks; line ends may
    be CRLF. Empty fields read as null and surrounding spaces are kept. Rows
    that do not fit the schema keep their raw text in ``_corrupt_record``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (spark.read.schema(full if keep_corrupt else schema)
            .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path))


def unparsed_rows(df: DataFrame) -> DataFrame:
    """Rows of a :func:`read_csv` result that did not parse, with their raw text."""
    return df.where(F.col(CORRUPT_COLUMN).isNotNull())


def write_csv(df: DataFrame, path: str) -> str:
    """Write a small, already sorted mart as one CSV file with a header, replacing earlier exports."""
    options = {"header": True, "quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}
    return write_table(df.coalesce(1), path, fmt="csv", options=options)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back an export with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema, keep_corrupt=False)


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """The users source from a CSV export: six text columns, one row per data line, repeats kept."""
    return read_csv(spark, path, USERS_TEXT_SCHEMA).select(*USERS_TEXT_SCHEMA.fieldNames())


def count_unparsed(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Number of data lines of a CSV export that do not fit ``schema``."""
    return unparsed_rows(read_csv(spark, path, schema).cache()).count()


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Export any small result as CSV for spreadsheets: dates as dd-MM-yyyy, doubles as cents text
    without trailing zeros, other values as text; rows in ``order_by`` order."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            cols.append(F.date_format(c, EXPORT_DATE_FORMAT).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            cols.append(amount_text(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    keys = [f"_order_{i}" for i, _ in enumerate(order_by or [])]
    text = df.select(*cols, *[F.col(k).alias(n) for k, n in zip(order_by or [], keys)])
    if keys:
        text = text.orderBy(*keys).drop(*keys)
    return write_csv(text, path)
