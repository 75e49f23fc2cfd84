import hashlib
import math
import pickle
from collections import Counter

import numpy as np
import pytest

from tagferry.llm import queries, slice_index
from tagferry.llm.documents import read_table
from tagferry.llm.slice_index import SliceIndex
from tagferry.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import get_physical_plan, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def compute_expected_report(rows: list[tuple]) -> list[tuple]:
    """Compute the product quantisation report in pure Python using brute-force centroid search."""
    valid_rows = sorted(
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    subvector_dim = len(valid_rows[0][1]) // 8
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            vector[start : start + subvector_dim] for _, vector, _ in valid_rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for centroid_id in set(assignments):
                cluster = [
                    subvector
                    for subvector, n in zip(subvectors, assignments, strict=True)
                    if n == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(values) // len(cluster) for values in zip(*cluster, strict=True)
                ]
        for i, subvector in enumerate(subvectors):
            distance, centroid_id = nearest(subvector, codebook)
            codes[i], errors[i] = f"{codes[i]}{centroid_id:02x}", errors[i] + distance
        components += [str(value) for centroid in codebook for value in centroid]
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors, strict=True):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return [
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            valid_rows, codes, errors, strict=True
        )
    ]


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    distances = (
        sum((a - b) ** 2 for a, b in zip(subvector, centroid, strict=True))
        for centroid in codebook
    )
    return min(
        (distance, centroid_id) for centroid_id, distance in enumerate(distances)
    )


@pytest.mark.parametrize("n_entries", [1, 16, 64, 65, 256])
@pytest.mark.parametrize("radius", [None, 0, 2, 1000])
def test_slice_index_finds_first_nearest_entry_for_any_initial_radius(
    monkeypatch, n_entries, radius
):
    monkeypatch.setattr(slice_index, "_BATCH_VALUES", 5000)
    rng = np.random.default_rng(n_entries)
    entries = rng.integers(-4, 5, (n_entries, 3))
    points = np.concatenate([rng.integers(-6, 7, (150, 3)), [[2**29, -(2**29), 0]]])
    indices, distances = SliceIndex(entries, radius).nearest(points)
    expected = [nearest(point, entries.tolist()) for point in points.tolist()]
    assert list(zip(distances, indices, strict=True)) == expected


def test_bitmasks_match_entries_within_hypercube():
    rng = np.random.default_rng(0)
    entries, points = rng.integers(-9, 10, (2, 100, 4))
    radii = rng.integers(0, 12, 100)
    masks = SliceIndex(entries).within(points, radii)
    assert masks.dtype == np.uint64
    for (low, high), point, radius in zip(masks.tolist(), points, radii, strict=True):
        expected_indices = np.flatnonzero(
            abs(entries - point).max(axis=1) <= radius
        ).tolist()
        assert low + (high << 64) == sum(1 << index for index in expected_indices)


def test_sample_matches_python_reference(spark, sample_corpus):
    expected = compute_expected_report(
        read_table(spark, sample_corpus, "embeddings").collect()
    )
    assert (
        collect_sorted_rows(queries.compressed_vectors(spark, sample_corpus))
        == expected
    )


def test_ties_duplicates_and_invalid_vectors_match_python_reference(spark, tmp_path):
    grid_vectors = (np.random.default_rng(1).integers(-3, 3, (90, 16)) / 4096).tolist()
    invalid_vectors = [
        None,
        *([value] + [0.0] * 15 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors = [
        *invalid_vectors,
        *[grid_vectors[0]] * 6,
        *grid_vectors,
        *[[-1e-9] * 16] * 50,
    ]
    rows = [(n - 3, vector, n % 3 or None) for n, vector in enumerate(vectors)]
    table(spark, rows, VECTORS_SCHEMA).repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_rows(
        queries.compressed_vectors(spark, str(tmp_path))
    ) == compute_expected_report(rows)


@pytest.mark.parametrize("n_entries", [5, 256])
def test_reloaded_codebooks_reproduce_reported_reconstruction_error(
    spark, tmp_path, n_entries
):
    points = np.random.default_rng(2).normal(size=(300, 6)).tolist()
    vectors_df = table(
        spark, [(n, point, 0) for n, point in enumerate(points)], VECTORS_SCHEMA
    )
    codebooks = train_codebooks(vectors_df, n_parts=3, n_entries=n_entries, n_rounds=1)
    codebooks.save(spark, f"{tmp_path}/codebooks")
    encoded_df = encode_vectors(vectors_df, codebooks).withColumnRenamed(
        "embedding", "original"
    )

    decoded_rows = decode_vectors(
        encoded_df, Codebooks.open(spark, f"{tmp_path}/codebooks")
    ).collect()
    assert len(decoded_rows) == len(points)
    for row in decoded_rows:
        original, decoded = (
            np.floor(4096 * np.array(vector))
            for vector in (row.original, row.embedding)
        )
        assert ((original - decoded) ** 2).sum() == row.error


def test_decoding_handles_edge_case_rows(spark, tmp_path):
    codebooks = Codebooks(np.array([[[0], [2]], [[4], [6]]]), scale=2)
    codes = [None, b"", b"\1\0", b"\1\0", b"\0\2", b"\0" * 100_000, b"\0\1"]
    schema = "vec_id bigint, code binary, embedding int"
    encoded_df = table(spark, [(n, code, 0) for n, code in enumerate(codes)], schema)
    expected = [None, None, [1.25, 2.25], [1.25, 2.25], None, None, [0.25, 3.25]]
    assert collect_sorted_rows(
        decode_vectors(encoded_df, codebooks), "vec_id", "embedding"
    ) == [*enumerate(expected)]
    assert decode_vectors(table(spark, [], schema), codebooks).collect() == []

    train_codebooks(table(spark, [], VECTORS_SCHEMA), n_parts=2).save(
        spark, f"{tmp_path}/untrained"
    )
    untrained = Codebooks.open(spark, f"{tmp_path}/untrained")
    assert collect_sorted_rows(decode_vectors(encoded_df, untrained), "embedding") == [
        (None,)
    ] * len(codes)


def test_training_and_encoding_handle_edge_case_rows(spark):
    rows = [
        (None, [0.5, 0.5]),
        (1, [0.25, -1.0]),
        (1, [0.25, -1.0]),
        (2, [3e38, -3e38]),
    ]
    rows += [(3, []), (4, [1.0]), (5, [1.0] * 100_000), (6, None), (7, [math.nan, 0.0])]
    schema = "vec_id bigint, embedding array<float>, code int, length string"
    vectors_df = table(spark, [(*row, 0, "own") for row in rows], schema)
    codebooks = pickle.loads(
        pickle.dumps(train_codebooks(vectors_df, n_parts=2, n_rounds=1))
    )
    assert codebooks.entries[0].ravel().tolist() == [
        1024,
        1024,
        math.isqrt(2**59),
        2048,
    ]
    assert codebooks.decode(b"\0\3") == pytest.approx([0.25, 0.5], abs=1 / 4096)

    encoded_df = encode_vectors(vectors_df, codebooks)
    assert collect_sorted_rows(encoded_df, "vec_id", "code", "error", "length") == [
        (None, b"\3\3", 0, "own"),
        *[(1, b"\0\0", 0, "own")] * 2,
        (2, b"\2\2", 0, "own"),
        *[(n, None, None, "own") for n in range(3, 8)],
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)

    untrained = train_codebooks(table(spark, [], schema))
    assert encode_vectors(vectors_df, untrained).filter("code IS NULL").count() == len(
        rows
    )
    assert encode_vectors(table(spark, [], schema), codebooks).collect() == []
    with pytest.raises(ValueError):
        train_codebooks(vectors_df, n_entries=257)
