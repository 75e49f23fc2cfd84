"""Caching helpers for reusing a DataFrame across actions. Lost partitions are recomputed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tagferry.runtime.session import default_settings

_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, letting AQE coalesce small partitions."""
    with default_settings(rows.sparkSession, _COALESCE_PARTITIONS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def warm_cache(rows: DataFrame) -> None:
    """Eagerly populate a DataFrame's cache so that concurrent actions do not each compute it."""
    rows.select().write.format("noop").mode("append").save()
