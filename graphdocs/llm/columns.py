"""Column helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def text_or_empty(text_col: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.endswith(name) for existing in existing_names):
        name += "_"
    return name


def select_with_row_struct(df: DataFrame, *cols: str) -> DataFrame:
    """Select ``cols`` plus a ``row`` struct of all input columns, so operators cannot overwrite the originals."""
    return df.select(F.struct("*").alias("row"), *cols)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add fields of a Python UDF's struct result as top-level columns. Spark evaluates the UDF only once."""
    return df.withColumns({name: struct[name] for name in field_names})
