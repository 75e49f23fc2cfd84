"""Tests that sketch-based estimates stay within their error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from tagferry.plans import audits
from tests import builders as b
from tests.comparing import collect_sorted_rows, run_spec


@pytest.fixture(scope="module")
def varied_catalog(tmp_path_factory) -> str:
    """Write a catalog with too many distinct names, widths and labels for sketches to be exact."""
    rng = random.Random(0)
    dumps = []
    for n in range(3000):
        names = {f"c{rng.randrange(20_000)}" for _ in range(int(rng.expovariate(0.15)))}
        columns = [
            b.column(name, description=rng.choice([None, "", name])) for name in names
        ]
        rare_labels = (f"rare {n} {k}" for k in range(4))
        common_label = f"common {int(rng.paretovariate(1))}"
        path = f"host/db{n % 3}/s/t{n}"
        dumps.append(
            b.make_table_dump(
                n, f"t{n}", columns, path=path, labels=[*rare_labels, common_label]
            )
        )
    return b.write_tables(tmp_path_factory.mktemp("varied"), entity_dumps=dumps)


@pytest.fixture(scope="module", params=["varied_catalog", "dirty_catalog"])
def catalog(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def objects(catalog) -> list[dict]:
    return run_spec("source_objects", catalog).to_pylist()


def group_by_catalog(objects: list[dict], level: str) -> dict[str | None, list[dict]]:
    """Group objects at the given level by catalog, with an all-catalog rollup keyed by None."""
    groups = defaultdict(list)
    for obj in objects:
        if obj["level"] == level:
            groups[obj["catalog_name"]].append(obj)
            groups[None].append(obj)
    return groups


def test_cardinalities(spark, catalog, objects):
    groups = group_by_catalog(objects, "column")
    for row in audits.approx_catalog_cardinalities(spark, catalog).collect():
        columns = groups.pop(row.catalog_name)
        names = {column["column_name"] for column in columns}
        descriptions = {column["raw_description"] for column in columns} - {None, ""}
        assert row.n_columns == len(columns)
        assert row.approx_names == pytest.approx(len(names), rel=0.05)
        assert row.approx_descriptions == pytest.approx(len(descriptions), rel=0.05)
    assert not groups


def test_width_quantiles(spark, catalog, objects):
    n_columns = Counter(obj["guid"] for obj in objects if obj["level"] == "column")
    groups = group_by_catalog(objects, "table")
    for row in audits.approx_table_width_quantiles(spark, catalog).collect():
        widths = sorted(
            n_columns[table["guid"]] for table in groups.pop(row.catalog_name)
        )
        n = len(widths)
        assert (row.n_tables, row.max_width) == (n, widths[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, width in enumerate(widths, 1) if width == estimate]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)
    assert not groups


def test_frequent_labels(spark, catalog, objects):
    containers = [obj for obj in objects if obj["level"] != "column"]
    label_counts = Counter(
        label for obj in containers for label in obj["labels"] if label is not None
    )
    estimates = audits.approx_frequent_labels(spark, catalog).collect()

    frequent_labels = {
        label
        for label in label_counts
        if label_counts[label] >= 0.01 * label_counts.total()
    }
    assert frequent_labels and frequent_labels <= {row.label for row in estimates}
    for row in estimates:
        assert row.total_uses == label_counts.total()
        assert label_counts[row.label] >= 0.005 * label_counts.total()
        assert row.approx_uses == pytest.approx(
            label_counts[row.label], abs=0.005 * label_counts.total()
        )


def test_empty_catalog_totals(spark, empty_catalog):
    assert collect_sorted_rows(
        audits.approx_catalog_cardinalities(spark, empty_catalog)
    ) == [(None, 0, 0, 0)]
    assert collect_sorted_rows(
        audits.approx_table_width_quantiles(spark, empty_catalog), "n_tables"
    ) == [(0,)]
    assert audits.approx_frequent_labels(spark, empty_catalog).isEmpty()
