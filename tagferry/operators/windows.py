"""Window functions over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Maximum group size for a regular window, which processes each group in a single task.
MAX_GROUP_ROWS = 20_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered without ties by `order`; see `prepare_ordered_groups`.

    If `sliced`, each row has the ID of a contiguous slice (range partition) of its group. Window
    functions are evaluated per slice, then adjusted using one summary row from each other slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @property
    def partition(self) -> list[str]:
        """The window partition columns. Input rows must retain these and the `order` columns."""
        return [*self.keys, SLICE_COLUMN] if self.sliced else [*self.keys]

    def with_previous(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add `value` from the previous row in the group (lag), or null for the first row."""
        return self._with_neighbour(rows, value, name, offset=1)

    def with_next(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add `value` from the next row in the group (lead), or null for the last row."""
        return self._with_neighbour(rows, value, name, offset=-1)

    def with_running_total(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add the group's inclusive running total of `value`, which must be non-null."""
        slice_sum = F.sum(value).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.sliced:
            return rows.withColumn(name, slice_sum)
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        totals = rows.groupBy(*self.partition).agg(F.sum(value).alias("_carry"))
        offsets = totals.withColumn(
            "_carry", coalesce(F.sum("_carry").over(prior_slices), lit(0))
        )
        joined = lookup_join(rows.withColumn(name, slice_sum), offsets, self.partition)
        return joined.withColumn(name, col(name) + col("_carry")).drop("_carry")

    def _with_neighbour(
        self, rows: DataFrame, value: str, name: str, offset: int
    ) -> DataFrame:
        slice_lag = lag(value, offset).over(self._within_slice())
        if not self.sliced:
            return rows.withColumn(name, slice_lag)
        boundary_value = (max_by if offset > 0 else min_by)(value, struct(*self.order))
        boundaries = rows.groupBy(*self.partition).agg(boundary_value.alias("_carry"))
        carryovers = boundaries.withColumn(
            "_carry", lag("_carry", offset).over(self._across_slices())
        )
        is_boundary = lag(SLICE_COLUMN, offset).over(self._within_slice()).isNull()
        flagged = rows.withColumns({name: slice_lag, "_at_edge": is_boundary})
        joined = lookup_join(flagged, carryovers, self.partition)
        neighbour = when(col("_at_edge"), col("_carry")).otherwise(col(name))
        return joined.withColumn(name, neighbour).drop("_carry", "_at_edge")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        """Return a window over each group's summary rows (at most one per shuffle partition)."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)


def prepare_ordered_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, OrderedGroups]:
    """Prepare rows for window functions, range partitioning them if any group is too large.

    The slices are materialized because range boundaries are sampled and would change if they were
    recomputed after an executor loss.
    """
    sliced = (
        not rows.groupBy(*keys).count().filter(f"count > {MAX_GROUP_ROWS}").isEmpty()
    )
    if sliced:
        partitioned = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *keys, *order
        )
        rows = materialize(
            partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
        )
    return rows, OrderedGroups(keys, order, sliced)


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number to a DataFrame of any size. `order` must have no ties."""
    rows, global_group = prepare_ordered_groups(
        rows.withColumn("_one", lit(1)), ["_one"], order
    )
    return global_group.with_running_total(rows, "_one", name).drop(
        *global_group.partition
    )
