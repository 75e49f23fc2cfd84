"""Explode computed arrays into rows."""

from pyspark.sql import Column, DataFrame


def explode_non_null(
    df: DataFrame, array_expr: Column, output_column: str
) -> DataFrame:
    """Return one row per non-null element of `array_expr`, with the element in `output_column`.

    This is several times faster than `explode(array_expr)` if the array is computed with lambdas:
    Spark would interpret the whole generator and copy the input row for every element. Using
    `explode_outer` keeps Spark from evaluating the array again in an inferred filter on its size.
    """
    with_array = df.withColumn("_items", array_expr)
    exploded = with_array.selectExpr(
        *df.columns, f"explode_outer(_items) AS {output_column}"
    )
    return exploded.filter(f"{output_column} IS NOT NULL")
