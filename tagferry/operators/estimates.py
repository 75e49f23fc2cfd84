"""Approximate statistics from mergeable sketches, which shuffle only a few kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tagferry.operators.grouping import rollup_by
from tagferry.operators.texts import explode_labels

# 2**12 registers give a standard error of 1.6%.
HLL_REGISTER_BITS = 12

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def estimate_catalog_cardinalities(objects: DataFrame) -> DataFrame:
    """Estimate distinct column names and descriptions per catalog and overall (null catalog)."""
    # HLL sketches ignore empty strings, as intended for descriptions. Hash names so empty ones count.
    sketches = (
        objects.filter("level = 'column'")
        .groupBy("catalog_name")
        .agg(
            count("*").alias("n_columns"),
            hll_sketch_agg(xxhash64("column_name"), HLL_REGISTER_BITS).alias("names"),
            hll_sketch_agg("raw_description", HLL_REGISTER_BITS).alias("descriptions"),
        )
    )
    return rollup_by(
        sketches,
        ["catalog_name"],
        expr("coalesce(sum(n_columns), 0) AS n_columns"),
        hll_sketch_estimate(hll_union_agg("names")).alias("approx_names"),
        hll_sketch_estimate(hll_union_agg("descriptions")).alias("approx_descriptions"),
    )


def estimate_width_quantiles(tables: DataFrame) -> DataFrame:
    """Estimate quantiles of table column counts per catalog and overall (null catalog)."""
    widths = tables.selectExpr("catalog_name", "size(columns) AS width")
    summary = rollup_by(
        widths,
        ["catalog_name"],
        count("width").alias("n_tables"),
        percentile_approx("width", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.max("width").alias("max_width"),
    )
    return summary.selectExpr(
        "catalog_name",
        "n_tables",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_width",
    )


def find_frequent_labels(containers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all labels with at least `min_share` of total uses, and none below half that share.

    The sketch tracks enough labels to keep its error under a tenth of `min_share`, and the filter
    threshold is midway between the two bounds.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}.")
    top_k = int(2 / min_share)
    max_tracked = int(40 / min_share)
    sketch = explode_labels(containers).selectExpr(
        f"approx_top_k(label, {top_k}, {max_tracked}) AS top", "count(*) AS total_uses"
    )
    labels = sketch.selectExpr("inline(top) AS (label, approx_uses)", "total_uses")
    return labels.filter(col("approx_uses") >= 0.75 * min_share * col("total_uses"))
