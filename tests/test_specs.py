"""Tests that the output of every job with a SQL spec matches that spec exactly."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagferry import JOBS
from tagferry.specs import has_spec
from tests.comparing import assert_matches_spec

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]

# These jobs process timestamps or null arrays (the size of a null array depends on ANSI mode).
SETTING_DEPENDENT_JOBS = [
    "asset_inventory",
    "input_rejects",
    "table_definitions",
    "upsert_entity_store",
    "stream_crawl_progress",
    "stream_hit_fetch_match",
]


@pytest.fixture(scope="class")
def comparisons(request, spark, sample_catalog, dirty_catalog) -> Iterator[dict]:
    """Run the class's selected test cases concurrently, since small jobs leave most cores idle."""
    catalog_dirs = {"sample": sample_catalog, "dirty": dirty_catalog}

    def compare_with_spec(name: str, catalog: str) -> int:
        return assert_matches_spec(
            JOBS[name](spark, catalog_dirs[catalog]), name, catalog_dirs[catalog]
        )

    cases = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare_with_spec, **case.callspec.params) for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("catalog", ["sample", "dirty"])
    @pytest.mark.parametrize("name", JOBS_WITH_SPECS)
    def test_output_matches_spec_and_is_not_empty(
        self, request, comparisons, name, catalog
    ):
        n_rows = comparisons[request.node].result()
        assert n_rows > 0, f"the {catalog} catalog does not exercise {name}"


@pytest.mark.parametrize("name", SETTING_DEPENDENT_JOBS)
def test_session_settings_do_not_change_the_result(
    spark, configure, dirty_catalog, name
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    assert_matches_spec(JOBS[name](spark, dirty_catalog), name, dirty_catalog)


@pytest.mark.parametrize(
    "name",
    [
        "migrate_root_execute",
        "plan_size_rollup",
        "asset_identity_groups",
        "stream_change_plan",
    ],
)
def test_empty_tables(spark, empty_catalog, name):
    assert_matches_spec(JOBS[name](spark, empty_catalog), name, empty_catalog)
