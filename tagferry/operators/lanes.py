"""Partition a script's statements into lanes that can run in parallel.

A *unit* is a catalog, a schema, or a table with its columns. Statements on different units are
independent, so keeping each unit in one lane and in order gives the same result as a serial run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, struct

from tagferry.functions.addresses import case_folded_names
from tagferry.model import PLAN_ORDER, TABLE_NAME_COLUMNS
from tagferry.operators.joins import lookup_join
from tagferry.operators.windows import with_row_number, prepare_ordered_groups
from tagferry.runtime.scratch import materialize


def assign_lanes(statements: DataFrame, n_lanes: int) -> DataFrame:
    """Assign each statement a `lane` and a 1-based `statement_no` within that lane.

    `statements` should be materialized. Names that differ only in ASCII case belong to the same
    unit, as they do in the target. Lane lengths differ by at most the size of the largest unit.
    Neither a lane nor a unit has to fit in a single task.
    """
    if n_lanes < 1:
        raise ValueError("A schedule needs at least one lane.")
    unit_key = struct(*case_folded_names(TABLE_NAME_COLUMNS)).alias("unit")
    keyed = statements.select(unit_key, *PLAN_ORDER, "statement")
    unit_sizes = materialize(
        keyed.groupBy("unit").agg(count("*").alias("size")), "units"
    )
    assigned = lookup_join(
        keyed, materialize(_balance_lanes(unit_sizes, n_lanes), "lanes"), ["unit"]
    ).drop("unit")
    assigned, lane_groups = prepare_ordered_groups(
        assigned.withColumn("one", lit(1)), ["lane"], PLAN_ORDER
    )
    numbered = lane_groups.with_running_total(assigned, "one", "statement_no")
    return numbered.select("lane", "statement_no", *PLAN_ORDER, "statement")


def _balance_lanes(unit_sizes: DataFrame, n_lanes: int) -> DataFrame:
    """Assign each `unit` to a `lane`, balancing the statement counts.

    Oversized units get a dedicated lane. The rest are distributed over the remaining lanes by
    descending size in snake order (round-robin, reversing direction on each pass). The imbalance
    added by a pass is at most its drop in unit size, so the total is bounded by the largest unit.
    """
    largest_sizes = [
        size
        for (size,) in unit_sizes.select("size").orderBy(desc("size")).take(n_lanes - 1)
    ]
    n_dedicated = _count_oversized(
        largest_sizes, unit_sizes.agg(F.sum("size")).first()[0], n_lanes
    )
    n_shared = n_lanes - n_dedicated
    ranked = with_row_number(
        unit_sizes.selectExpr("unit", "-size AS rank"), ["rank", "unit"], "place"
    )
    cycle_pos = f"(place - 1 - {n_dedicated}) % {2 * n_shared}"
    shared_lane = (
        f"{n_dedicated} + least({cycle_pos}, {2 * n_shared - 1} - {cycle_pos})"
    )
    return ranked.selectExpr(
        "unit", f"int(if(place <= {n_dedicated}, place - 1, {shared_lane})) AS lane"
    )


def _count_oversized(
    largest_sizes: Sequence[int], total_size: int, n_lanes: int
) -> int:
    """Count the units that reach the average lane size, excluding larger units and their lanes."""
    for n_larger, size in enumerate(largest_sizes):
        if size * (n_lanes - n_larger) < total_size:
            return n_larger
        total_size -= size
    return len(largest_sizes)
