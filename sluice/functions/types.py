"""Type mapping applied while loading: doubles, decimals, arrays as JSON.

Every mapping is one ``select`` built from the frame's schema, so it runs in
the JVM with the rest of the plan and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A type rule maps a field and its column to a new column, or None to keep it.
TypeRule = Callable[[T.StructField, Column], Column | None]


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def map_types(df: DataFrame, rule: TypeRule) -> DataFrame:
    """Apply a type rule to every column, keeping names and order."""
    cols = []
    for field in df.schema.fields:
        column = _col(field.name)
        mapped = rule(field, column)
        cols.append(column if mapped is None else mapped.alias(field.name))
    return df.select(*cols)


def arrays_as_json(field: T.StructField, column: Column) -> Column | None:
    """Rule: an array column becomes its JSON text; a null list stays null."""
    if isinstance(field.dataType, T.ArrayType):
        return F.when(column.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(column))
    return None


def decimals_as_double(field: T.StructField, column: Column) -> Column | None:
    """Rule: a column that arrived as a decimal becomes a double."""
    if isinstance(field.dataType, T.DecimalType):
        return column.cast("double")
    return None


def floats_as_decimal(precision: int = 38, scale: int = 9) -> TypeRule:
    """Rule: float and double columns become ``decimal(precision, scale)``.

    Values round to ``scale`` places with halves away from zero; NaN becomes
    null; a value too large for the precision (or infinite) fails the load,
    whatever the session's ANSI setting.
    """
    target = T.DecimalType(precision, scale)
    limit = 10.0 ** (precision - scale)

    def rule(field: T.StructField, column: Column) -> Column | None:
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            too_large = F.abs(column) >= F.lit(limit)
            message = F.concat(F.lit(f"{field.name}: value does not fit decimal({precision},{scale}): "),
                               column.cast("string"))
            return (F.when(F.isnan(column), F.lit(None).cast(target))
                     .when(too_large, F.raise_error(message).cast(target))
                     .otherwise(column.cast(target)))
        return None

    return rule


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Every array column as JSON text."""
    return map_types(df, arrays_as_json)


def doubles_as_double(df: DataFrame) -> DataFrame:
    """Keep double columns as doubles (bit-identical), turning decimals back to doubles."""
    return map_types(df, decimals_as_double)


def floats_to_decimal(df: DataFrame, precision: int = 38, scale: int = 9) -> DataFrame:
    """Every floating-point column as a fixed-precision decimal."""
    return map_types(df, floats_as_decimal(precision, scale))


SCHEMA_ROWS = "table_name string, column_name string, ordinal int, data_type string"


def schema_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): 1-based position and SQL type name.

    Built from each frame's schema, which Spark resolves from the Parquet
    footer or JDBC metadata when the frame is created, so no data is read.
    """
    rows = [(name, field.name, i + 1, field.dataType.simpleString())
            for name, df in tables.items() for i, field in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)
