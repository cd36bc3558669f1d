"""Reshape small result tables into one long table of cells.

Results with different columns (machines and means, shifts and rates, a row of
KPIs) can share one table when each cell becomes a row: row number, column
name, and the value either as a double (numbers) or as text. The reshape runs
on aggregated results only, whose size is the number of groups, never on
input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.numeric import round_half_up

LONG_COLUMNS = ["row_no", "column_name", "num_value", "text_value"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def to_long(result: DataFrame, order: list[Column] | None = None,
            num_scale: int | None = None) -> DataFrame:
    """One row per result row and column: row_no (from 1 in `order`),
    column_name, num_value, text_value. A null cell leaves both values null.
    Without `order` the result must have at most one row."""
    if order:
        numbered = result.withColumn("_row_no", F.row_number().over(Window.orderBy(*order)))
    else:
        numbered = result.withColumn("_row_no", F.lit(1))
    cells = []
    for field in result.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, _NUMERIC):
            num = c.cast("double")
            if num_scale is not None:
                num = round_half_up(num, num_scale)
            text = F.lit(None).cast("string")
        else:
            num = F.lit(None).cast("double")
            text = c.cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"),
                              num.alias("num_value"), text.alias("text_value")))
    return numbered.select(F.col("_row_no").cast("int").alias("row_no"),
                           F.inline(F.array(*cells)))
