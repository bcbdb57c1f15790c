"""Typed loads of header CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullpen.schemas import GAME_LINE


# Stands for a quoted empty field while reading, as the reader makes unquoted empty fields NULL.
EMPTY = "\u0001"


def _typed(field: T.StructField) -> Column:
    """A trimmed text field as its declared type; one that does not fit fails the load.

    A field is converted once, and only where that gives NULL is its text looked at.
    """
    raw = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.trim(F.when(raw == EMPTY, "").otherwise(raw)).alias(field.name)
    text, value = F.trim(raw), raw.try_cast(field.dataType)
    if isinstance(field.dataType, T.DateType):
        value = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), value)
    elif isinstance(field.dataType, T.DecimalType):
        value = F.when(raw.try_cast("decimal(38,18)") == value, value)  # no digits may be rounded away
    bad = F.raise_error(F.concat(F.lit(f"not a {field.dataType.simpleString()} in {field.name}: "), text))
    return F.coalesce(value, F.when(~text.isin("", EMPTY), bad).cast(field.dataType)).alias(field.name)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files at ``path`` with a declared schema.

    Spaces (U+0020) around fields are removed, quoted ones too; other white space
    is kept.  An empty field is NULL, a quoted empty text stays empty.  A line with
    too many or too few fields, or a field that does not parse exactly as its
    declared type, fails the whole load.
    """
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    rows = (
        spark.read.schema(texts)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", EMPTY)
        .option("enforceSchema", "false")
        .csv(path)
    )
    return rows.select(*map(_typed, schema))


def load_game_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load game lines delivered as header CSV files, typed as the game feed."""
    return load_csv(spark, path, GAME_LINE)
