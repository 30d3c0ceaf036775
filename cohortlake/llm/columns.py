"""Helpers for mapping between arbitrary input column names and an operator's internal schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_column(name: str) -> Column:
    """Cast a column to long and alias it as ``id``."""
    return column(name).cast("long").alias("id")


def text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def valid_utf8_column(name: str) -> Column:
    """Return :func:`text_column` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_column(name))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the id and text columns, aliased as ``id`` and ``text``."""
    return docs.select(id_column(id_col), text_column(text_col).alias("text"))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions."""
    return F.struct("*").alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    nested = df.withColumn(temp_name, struct_col)
    columns = {
        field: nested[temp_name][field]
        for field in nested.schema[temp_name].dataType.names
    }
    return nested.withColumns(columns).drop(temp_name)
