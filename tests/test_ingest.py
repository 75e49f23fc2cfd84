"""Tests for ingesting raw JSON exports. The corrupt lines are synthetic test data."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tagferry import JOBS, Inputs, Migration, latest_version, migrate
from tagferry.plans import ingest
from tagferry.sources.json_files import parse_bodies
from tests import builders as b
from tests.comparing import collect_sorted_rows, read_script

HIT = json.dumps({"id": "t", "qualifiedName": "h/db/s/t", "entityType": b.TABLE})
CORRUPT_BODIES = [
    None,
    "",
    HIT[:-1],
    HIT + HIT,
    f"[{HIT}]",
    f"{HIT}]}}",
    "<html>\r\n502</html>",
]


def make_response_json(guid: str, description: str) -> str:
    dump = b.make_table_dump(
        0, guid, [b.column("c", description="kept")], description=description
    )
    entities = [*dump["entities"], b.make_entity("second", b.TABLE, "ignored")]
    return json.dumps(
        {"entities": entities, "referredEntities": dump["referredEntities"]}
    )


@pytest.fixture
def raw_export(tmp_path) -> str:
    lines = [
        b.make_line(0, "hit", HIT),
        b.make_line(0, "hit", HIT),
        b.make_line(1, "hit", HIT.replace('"t"', '"never fetched"')),
        b.make_line(2, "hit", '{"id": "t"}'),
        b.make_line(3, "entity", make_response_json("t", "new"), minute=10),
        b.make_line(4, "entity", make_response_json("u", "late"), minute=-10),
        b.make_line(5, "entity", '{"error": "throttled"}'),
        b.make_line(6, "entity", make_response_json("t", "cut off")[:-1], minute=20),
        *(b.make_line(10 + n, "hit", body) for n, body in enumerate(CORRUPT_BODIES)),
    ]
    existing_dumps = [
        b.make_table_dump(seq, guid, description="stored")
        for seq, guid in enumerate("tu")
    ]
    return b.write_tables(tmp_path, export_lines=lines, entity_dumps=existing_dumps)


def test_invalid_hit_lines_are_quarantined_with_raw_body(spark, raw_export, output_dir):
    ingest.ingest_hit_lines(spark, raw_export, output_dir)
    results = latest_version(spark, output_dir)

    assert collect_sorted_rows(results.read("search_hits"), "hit_seq", "id") == [
        (0, "t"),
        (1, "never fetched"),
    ]
    assert collect_sorted_rows(
        results.read("quarantine"), "line_id", "reason", "body"
    ) == [
        (2, "incomplete", '{"id": "t"}'),
        *((10 + n, "corrupt", body) for n, body in enumerate(CORRUPT_BODIES)),
    ]


def test_ingested_tables_and_raw_export_produce_same_script(
    spark, raw_export, output_dir
):
    inputs = Inputs(raw_export)
    for ingest_job in (ingest.ingest_hit_lines, ingest.ingest_entity_lines):
        ingest_job(spark, raw_export, output_dir)
        inputs = inputs.updated_by(latest_version(spark, output_dir))
    table_results = migrate(spark, inputs, Migration(style="compat"), output_dir)
    ingest.migrate_json_export(spark, raw_export, output_dir)
    raw_results = latest_version(spark, output_dir)

    assert read_script(raw_results) == read_script(table_results)
    assert 'IS "new";' in read_script(raw_results)
    assert collect_sorted_rows(raw_results.read("rejects"), "hit_seq", "reason") == [
        (1, "missing_entity")
    ]
    assert collect_sorted_rows(raw_results.read("quarantine"), "line_id", "reason") == [
        (5, "no_entity"),
        (6, "corrupt"),
        *((10 + n, "corrupt") for n in range(len(CORRUPT_BODIES))),
    ]


def test_entity_store_upsert_is_idempotent(spark, raw_export, output_dir):
    upsert_log = ingest.upsert_entity_store(spark, raw_export, output_dir)
    first = latest_version(spark, output_dir)
    ingest.upsert_entity_store(spark, Inputs(raw_export).updated_by(first), output_dir)
    second = latest_version(spark, output_dir)

    assert collect_sorted_rows(upsert_log, "action", "description") == [
        ("stale", "stored"),
        ("updated", "new"),
    ]
    assert collect_sorted_rows(first.read("quarantine"), "line_id") == [(5,), (6,)]
    stores = [
        v.read("entity_dumps").orderBy("dump_seq").collect() for v in (first, second)
    ]
    assert stores[0] == stores[1]
    assert stores[0][-1].crawl_root == f"{b.HOST}/db"
    assert (
        stores[0][-1].referredEntities["column-c"].attributes.userDescription == "kept"
    )


def test_upsert_assigns_sequence_number_and_crawl_root_to_each_dump(
    spark, sample_catalog, output_dir
):
    n_guids = ingest.upsert_entity_store(spark, sample_catalog, output_dir).count()
    merged = Inputs(sample_catalog).after(spark, output_dir)
    ingest.upsert_entity_store(spark, merged, output_dir)
    stores = [
        inputs.read(spark, "entity_dumps")
        for inputs in (merged, merged.after(spark, output_dir))
    ]

    first, second = (
        collect_sorted_rows(store, "dump_seq", "fetched_at", "crawl_root")
        for store in stores
    )
    assert first == second and all(root is not None for *_, root in first)
    progress = JOBS["stream_crawl_progress"](spark, merged)
    assert (
        sum(n_dumps for (n_dumps,) in collect_sorted_rows(progress, "n_dumps"))
        == n_guids
    )


def test_lines_over_twenty_million_characters_are_not_dropped(
    spark, tmp_path, output_dir
):
    padding = "x" * 20_000_001
    truncated_body = f'{{"entities": "{padding}'
    lines = [
        b.make_line(0, "hit", HIT.replace("h/db", f"{padding}/db")),
        b.make_line(1, "entity", make_response_json("t", "older")),
        b.make_line(
            2, "entity", make_response_json("t", f"<{padding}>newer"), minute=1
        ),
        b.make_line(3, "entity", truncated_body),
    ]
    source = b.write_tables(tmp_path, export_lines=lines)

    assert collect_sorted_rows(
        ingest.ingest_hit_lines(spark, source), "line_id", "status"
    ) == [(0, "ok")]
    entities = ingest.ingest_entity_lines(spark, source, output_dir)
    assert collect_sorted_rows(entities, "line_id", "status") == [
        (1, "ok"),
        (2, "ok"),
        (3, "corrupt"),
    ]
    assert (
        latest_version(spark, output_dir).read("quarantine").first().body
        == truncated_body
    )
    statements = collect_sorted_rows(
        ingest.migrate_json_export(spark, source), "statement"
    )
    assert ('COMMENT ON TABLE db.s.t IS "newer";',) in statements
    profile = ingest.export_field_profile(spark, source).drop("type_name")
    expected_counts = {
        ("attributes.name", 2, 0, 0),
        ("attributes.userDescription", 2, 0, 0),
    }
    assert expected_counts <= set(collect_sorted_rows(profile))


@pytest.mark.parametrize("depth", [1100, 60_000])
def test_deeply_nested_extra_keys_do_not_invalidate_line(spark, tmp_path, depth):
    nested = '[{"a]\\"":' * (depth // 2) + "null" + "}]" * (depth // 2)
    hit = f'{{"trace": {nested}, {HIT[1:]}'
    entity = make_response_json("t", "deep").replace(
        '"attributes": {', f'"attributes": {{"x": {nested},', 1
    )
    entity = entity.replace('"guid"', f'"lineage": {nested}, "guid"', 1)
    lines = [
        b.make_line(0, "hit", hit),
        b.make_line(1, "hit", hit.replace("null}", "null]")),
    ]
    lines += [b.make_line(2, "entity", entity)] * 2 + [
        b.make_line(3, "entity", make_response_json("u", "flat"))
    ]
    lines += [b.make_line(4, "entity", entity.replace("null}]", "nul}]", 1))]
    source = b.write_tables(tmp_path, export_lines=lines)

    hits = ingest.ingest_hit_lines(spark, source)
    assert collect_sorted_rows(hits, "line_id", "status", "id") == [
        (0, "ok", "t"),
        (1, "corrupt", None),
    ]
    entities = collect_sorted_rows(
        ingest.ingest_entity_lines(spark, source), "line_id", "description"
    )
    assert entities == [(2, "deep"), (3, "flat"), (4, None)]
    profile = ingest.export_field_profile(spark, source).drop("type_name")
    expected_counts = {
        ("lineage", 1, 0, 1),
        ("attributes.x", 1, 0, 1),
        ("attributes.length", 0, 2, 0),
    }
    assert expected_counts <= set(collect_sorted_rows(profile))


LONG_KEYS = ["k" * 50_001, "\U0001f600" * 25_001, '"\\: ' * 13_000]


def test_long_keys_are_parsed_and_profiled_without_truncation(spark, tmp_path):
    lines = []
    for key in LONG_KEYS:
        dump = json.loads(make_response_json("t", key))
        dump["entities"][0][key] = {key: [1]}
        dump["entities"][0]["attributes"][key] = None
        for kind, body in (("hit", {key: key, **json.loads(HIT)}), ("entity", dump)):
            lines.append(
                b.make_line(len(lines), kind, json.dumps(body, ensure_ascii=False))
            )
    source = b.write_tables(tmp_path, export_lines=lines)

    assert (
        collect_sorted_rows(ingest.ingest_hit_lines(spark, source), "status", "id")
        == [("ok", "t")] * 3
    )
    entities = collect_sorted_rows(
        ingest.ingest_entity_lines(spark, source), "line_id", "description"
    )
    assert entities == list(zip((1, 3, 5), LONG_KEYS, strict=True))
    profile = set(
        collect_sorted_rows(
            ingest.export_field_profile(spark, source).drop("type_name")
        )
    )
    assert all(
        {(key, 1, 0, 2), (f"attributes.{key}", 0, 1, 2)} <= profile for key in LONG_KEYS
    )
    assert ("attributes.name", 3, 0, 0) in profile


def test_long_key_parsing_matches_stdlib_json(spark):
    key = LONG_KEYS[0]
    valid_bodies = [
        json.dumps({"found": {k: {"guid": k}, "short": None}, k: {k: 1}})
        for k in LONG_KEYS
    ]
    valid_bodies += [
        f'{{"found": {{"{key[:n]}" : {{"guid": "g"}}}}}}'
        for n in (24_999, 50_000, 50_001)
    ]
    valid_bodies += [f'{{"found": {{"{key}": null, "{key}": null}}}}']
    corrupt_bodies = [
        valid_bodies[0][:-1],
        valid_bodies[0][:60_000],
        valid_bodies[0] * 2,
        f'"{key}"',
        f'{{"{key}"}}',
        "null",
    ]
    corrupt_bodies += [
        f'{{"{key}{invalid_suffix}": 1}}' for invalid_suffix in ("\n", "\\x", "\\", '"')
    ]
    lines = spark.createDataFrame(
        enumerate(valid_bodies + corrupt_bodies), "line_id long, body string"
    )
    schema = StructType.fromDDL("found map<string, struct<guid: string>>")

    parsed = (
        parse_bodies(lines, schema)
        .select("line_id", "document")
        .orderBy("line_id")
        .collect()
    )

    documents = [row.asDict(recursive=True)["document"] for row in parsed]
    expected = [{"found": json.loads(body)["found"]} for body in valid_bodies] + [
        None
    ] * len(corrupt_bodies)
    assert [
        index for index, document in enumerate(documents) if document != expected[index]
    ] == []


def test_only_new_and_changed_entities_are_planned(spark, tmp_path, output_dir):
    def make_table(seq: int, guid: str, data_type: str = "int", **kwargs) -> dict:
        return b.make_table_dump(
            seq, guid, [b.column("c", data_type=data_type)], **kwargs
        )

    def make_entity_line(line_id: int, guid: str, minute: int = 0, **kwargs) -> dict:
        dump = make_table(0, guid, **kwargs)
        body = {key: dump[key] for key in ("entities", "referredEntities")}
        return b.make_line(line_id, "entity", json.dumps(body), minute)

    guids = "retyped", "reordered", "late", "absent"
    existing_dumps = [
        make_table(seq, guid, labels=["a", "b"]) for seq, guid in enumerate(guids)
    ]
    lines = [
        make_entity_line(
            10,
            "retyped",
            data_type="date",
            labels=["a", None, "b"],
            description="<p></p>",
        ),
        *[make_entity_line(11, "reordered", labels=["b", "a"])] * 2,
        make_entity_line(12, "late", minute=-1),
        make_entity_line(13, "new", description="second", minute=1),
        make_entity_line(14, "new", description="first"),
        b.make_line(15, "entity", "{"),
    ]
    source = Inputs(
        b.write_tables(tmp_path, entity_dumps=existing_dumps, export_lines=lines)
    )
    plan = ingest.migrate_changed_entities(spark, source, output_dir)
    results = latest_version(spark, output_dir)

    assert collect_sorted_rows(
        plan, "hit_seq", "step", "item_pos", "guid", "action", "tag_key", "value"
    ) == [
        (11, 1, 0, "reordered", "updated", "b", None),
        (11, 1, 1, "reordered", "updated", "a", None),
        (11, 3, 0, "reordered", "updated", "classifications", ""),
        (11, 4, 0, "reordered", "updated", None, ""),
        (13, 3, 0, "new", "inserted", "classifications", ""),
        (13, 4, 0, "new", "inserted", None, "second"),
    ]
    assert read_script(results).endswith(
        "COMMENT ON TABLE `db`.`s`.`new` IS 'second';\n"
    )
    assert collect_sorted_rows(results.read("rejects"), "hit_seq", "reason") == [
        (10, "null_label")
    ]
    assert collect_sorted_rows(results.read("quarantine"), "line_id") == [(15,)]
    ingest.upsert_entity_store(spark, source, output_dir)
    assert ingest.migrate_changed_entities(
        spark, source.after(spark, output_dir)
    ).isEmpty()


def test_each_type_export_is_written_as_one_json_document(
    spark, dirty_catalog, output_dir
):
    ingest.load_type_definitions(spark, dirty_catalog, output_dir)
    part_files = Path(latest_version(spark, output_dir).path("landing")).glob("part-*")

    assert sorted(json.loads(file.read_text())["export_id"] for file in part_files) == [
        1,
        2,
        7,
    ]


def test_only_failed_fetches_remain_in_backlog(spark, tmp_path, output_dir):
    responses = {
        guid: json.loads(make_response_json(guid, "fetched"))
        for guid in ("new", "moved")
    }
    existing_dumps = [
        b.make_table_dump(0, "known"),
        b.make_table_dump(1, "moved", path="old/path/t"),
    ]
    hit_guids = ["known", "new", "new", "moved", "gone", None]
    hits = [b.make_hit(seq, guid, minute=5) for seq, guid in enumerate(hit_guids)]
    inputs = Inputs(
        b.write_tables(tmp_path, search_hits=hits, entity_dumps=existing_dumps)
    )

    def open_source():
        return lambda guid, _path, _type: responses[guid]

    backlog = ingest.entity_fetch_backlog(
        spark, inputs, output_dir, open_source, connections=2
    )
    fetched = inputs.updated_by(latest_version(spark, output_dir))
    ingest.upsert_entity_store(spark, fetched, output_dir)
    merged = latest_version(spark, output_dir)

    assert collect_sorted_rows(backlog, "id", "n_hits", "reason") == [
        ("gone", 1, "never_fetched"),
        ("moved", 1, "moved"),
        ("new", 2, "never_fetched"),
    ]
    assert "KeyError" in merged.read("quarantine").first().body
    remaining = ingest.entity_fetch_backlog(spark, inputs.updated_by(merged))
    assert collect_sorted_rows(remaining, "id") == [("gone",)]
