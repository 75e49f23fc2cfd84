"""Read WARC archives and reassemble segmented records.

Each file is streamed and parsed once, regardless of size. Unsegmented records are decoded during
that pass. Segments may be spread across files, so they are grouped by origin id and validated
against the declared total length. They are then streamed in segment order through the same chunk
decoding and digest verification, so a record never has to fit in a single row.
"""

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagferry.llm.batches import BATCH_BYTES, prepare_workers
from tagferry.llm.warc_format import (
    HttpFramingError,
    RecordFragment,
    decode_http_body,
    read_fragments,
    parse_int_field,
)
from tagferry.llm.warc_writer import PAGE_ID_FIELD, UNKNOWN_URL
from tagferry.operators.grouping import latest_per_key
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize

# Each distinct file suffix requires a separate scan.
MAX_SUFFIXES = 16

# The Hadoop client bundled with Spark only accepts the second, shaded name of the codec option.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_SUFFIX_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)

_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to",
    "digest",
    "is_http",
)
_RECORD_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string, date string, refers_to string,
    file string, n_segments bigint, payload_bytes bigint, payload_digest string, payload binary,
    status string
"""
_RECORD_OR_FRAGMENT_SCHEMA = f"""
    {_RECORD_SCHEMA}, digest string, is_http boolean, origin_id string, segment bigint,
    total_length bigint, ordinal bigint, offset bigint, block binary, n_bytes bigint
"""
_ROWS_PER_BATCH = 1024

_Batches = Iterator[pa.RecordBatch]


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Return the rows of `index_warc` plus a `payload` stripped of HTTP headers and framing.

    Each payload is stored as a single value. Records with a payload over `max_record_bytes`
    therefore get only its size and digest, with status `too_large`.
    """
    return _read_records(spark, path, max_record_bytes)


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """Index and validate each logical record in the plain or gzipped WARC files at a path.

    Files and records can be any size. Nothing is dropped silently. Each row's `status` is either
    `ok` or the reason it has no payload:

    - `damaged`: a region of the file could not be parsed. Reading resumes at the next record.
    - `missing_segments`, `wrong_length`: segments are missing or do not match the declared length.
    - `bad_framing`, `wrong_digest`: the chunked transfer encoding or the payload is corrupt.

    Segments are deduplicated, keeping the longest copy. A record is returned once per occurrence
    of its first segment. Revisit records have no payload; see `resolve_revisits`. Empty files
    produce no rows.

    Returns:
        `record_id`, `record_type`, `page_id`, `url`, `date`, `refers_to`, `file`, `n_segments`,
        `payload_bytes`, the SHA-1 `payload_digest` in hex, and `status`.

    Raises:
        ValueError: if a file name has no suffix.
    """
    return _read_records(spark, path, None).drop("payload")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` and `original_page_id` from the record it refers to.

    Unmatched revisits get the status `missing_original`. The input is scanned several times, so it
    should come from a materialized table.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit)
    non_revisits_df = records.where(~is_revisit)
    candidates_df = non_revisits_df.where("record_id IS NOT NULL").select(
        col("record_id").alias("refers_to"),
        struct("page_id", "status", *columns).alias("original"),
        (col("status") == "ok").alias("is_ok"),
    )
    originals_df = latest_per_key(candidates_df, ["refers_to"], ["is_ok"]).drop("is_ok")
    resolved_df = lookup_join(revisits_df, originals_df, ["refers_to"]).withColumns(
        {name: col("original")[name] for name in columns}
        | {"status": coalesce("original.status", lit("missing_original"))}
        | {"original_page_id": col("original.page_id")}
    )
    return non_revisits_df.unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )


def _read_records(spark: SparkSession, path: str, kept_bytes: int | None) -> DataFrame:
    prepare_workers(spark)
    parsed_df = _map_rows(
        _read_raw_lines(spark, path),
        partial(_parse_files, kept_bytes),
        _RECORD_OR_FRAGMENT_SCHEMA,
    )
    parsed_df = materialize(parsed_df, "records")
    segments_df = _ordered_segments(parsed_df.where("segment IS NOT NULL"))
    reassembled_df = _map_rows(
        segments_df, partial(_reassemble_segments, kept_bytes), _RECORD_SCHEMA
    )
    return (
        parsed_df.where("segment IS NULL")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's raw bytes, split on line feeds, as consecutive rows in one partition.

    Registering Hadoop's passthrough codec for the file suffix prevents Spark from splitting the
    file or decompressing it, which would fail at the first corruption.
    """
    suffix_col = regexp_extract("_metadata.file_name", r"\.[^.]+\z", 0)
    suffixes_df = (
        spark.read.format("binaryFile").load(path).select(suffix_col).distinct()
    )
    suffixes = [suffix for (suffix,) in suffixes_df.take(MAX_SUFFIXES + 1)] or [".warc"]
    if "" in suffixes or len(suffixes) > MAX_SUFFIXES:
        raise ValueError(
            f"The files at {path} need a common suffix, such as .warc or .warc.gz."
        )

    def read_lines(suffix: str) -> DataFrame:
        codec_options = {
            "io.compression.codecs": _PASSTHROUGH_CODEC,
            **dict.fromkeys(_SUFFIX_OPTIONS, suffix),
        }
        lines_df = spark.read.options(**codec_options).text(path, lineSep="\n")
        matching_df = lines_df.where(col("_metadata.file_name").endswith(suffix))
        return matching_df.selectExpr(
            "_metadata.file_path", "_metadata.file_size", "binary(value)"
        )

    return reduce(DataFrame.union, map(read_lines, suffixes)).toDF(
        "file", "size", "line"
    )


def _ordered_segments(fragments: DataFrame) -> DataFrame:
    """Return a header and `status` row for each record, followed by its block fragments in order.

    Length validation and deduplication use only metadata, so blocks are shuffled just once. Only
    a segment's last fragment has `n_bytes`, so a truncated copy is never selected.
    """
    copy_key = struct("file", "ordinal")
    segments_df = (
        fragments.where("n_bytes IS NOT NULL")
        .groupBy("origin_id", "segment")
        .agg(
            count("*").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.max("total_length").alias("total_length"),
            F.max(struct(*_HEADER_COLUMNS, "file")).alias("head"),
            max_by(copy_key, struct("n_bytes", copy_key)).alias("copy"),
        )
    )
    status_expr = """
        CASE WHEN origin_id IS NULL OR min(segment) != 1 OR max(segment) != count(*)
                  OR max_by(total_length, segment) IS NULL THEN 'missing_segments'
             WHEN sum(n_bytes) != max_by(total_length, segment) THEN 'wrong_length'
             ELSE 'ok' END AS status
    """
    headers_df = segments_df.groupBy("origin_id").agg(
        min_by("head", "segment").alias("head"),
        min_by("n_copies", "segment").alias("n_copies"),
        count("*").alias("n_segments"),
        expr(status_expr),
    )

    copies_df = fragments.where("offset = 0").select(copy_key.alias("copy"))
    discarded_df = materialize(
        copies_df.join(segments_df.select("copy"), "copy", "anti"), "spare-segments"
    )
    deduped_df = fragments.where("origin_id IS NOT NULL").join(
        discarded_df, copy_key == col("copy"), "anti"
    )
    sort_keys = "origin_id", "segment", "offset"
    combined_df = headers_df.unionByName(
        deduped_df.select(*sort_keys, "block"), allowMissingColumns=True
    )
    return combined_df.repartition("origin_id").sortWithinPartitions(*sort_keys)


def _map_rows(
    rows: DataFrame, transform: Callable[[_Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition, emitting its rows in Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: _Batches) -> _Batches:
        buffer, n_bytes = [], 0
        for row in transform(batches):
            buffer.append(row)
            n_bytes += len(row.get("block") or row.get("payload") or b"")
            if len(buffer) == _ROWS_PER_BATCH or n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _parse_files(kept_bytes: int | None, lines: _Batches) -> Iterator[dict]:
    """Yield one decoded row per unsegmented record and one row per segment fragment."""
    for (file, size), file_chunks in groupby(_rejoin_lines(lines), itemgetter(0)):
        content = _truncate_stream(map(itemgetter(1), file_chunks), size)
        fragments = read_fragments(content, is_gzipped=not file.endswith(".warc"))
        for ordinal, first in enumerate(fragments):
            row = _parse_header(first.fields if first else {}) | {
                "file": file,
                "ordinal": ordinal,
            }
            try:
                yield from _record_rows(
                    row, _iter_record_fragments(chain([first], fragments)), kept_bytes
                )
            except _CorruptRecordError:
                yield {"file": file, "n_segments": 1, "status": "damaged"}


def _rejoin_lines(batches: _Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield `((file, size), data)` for each file in each batch, with line feeds restored."""
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        lines_by_file = pa.ListArray.from_arrays(
            offsets, batch["line"].cast(pa.binary())
        )
        for start, joined in zip(
            offsets[:-1], pc.binary_join(lines_by_file, b"\n"), strict=True
        ):
            file_key = batch["file"][start].as_py(), batch["size"][start].as_py()
            yield file_key, joined.as_py() + b"\n"


def _truncate_stream(content: Iterable[bytes], n_bytes: int) -> Iterator[bytes]:
    """Drop the trailing line feed if the original file did not end with one."""
    for chunk in content:
        yield chunk[:n_bytes]
        n_bytes -= len(chunk)


class _CorruptRecordError(Exception):
    """Raised when corrupt data is found in place of a record's next fragment."""


def _iter_record_fragments(
    fragments: Iterator[RecordFragment | None],
) -> Iterator[RecordFragment]:
    while fragment := next(fragments):
        yield fragment
        if fragment.is_last:
            return
    raise _CorruptRecordError


def _record_rows(
    header: dict, fragments: Iterator[RecordFragment], kept_bytes: int | None
) -> Iterator[dict]:
    if header["segment"] is not None:
        for _, offset, data, is_last in fragments:
            n_bytes = offset + len(data) if is_last else None
            yield header | {"offset": offset, "block": data, "n_bytes": n_bytes}
        return
    decoded = _decode_block(
        header, (fragment.data for fragment in fragments), kept_bytes
    )
    # The decoder may stop early, so drain the remaining fragments to verify the record is intact.
    for _ in fragments:
        pass
    yield header | decoded | {"n_segments": 1}


def _reassemble_segments(kept_bytes: int | None, batches: _Batches) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("origin_id")):
        header_row = next(group)
        record = header_row | header_row["head"]
        if record["status"] == "ok":
            record |= _decode_block(record, map(itemgetter("block"), group), kept_bytes)
        for _ in range(record["n_copies"]):
            yield record


def _parse_header(fields: dict[str, str]) -> dict:
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int_field(fields, PAGE_ID_FIELD.lower()),
        "url": None if url == UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "digest": fields.get("warc-payload-digest", ""),
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "origin_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "segment": parse_int_field(fields, "warc-segment-number"),
        "total_length": parse_int_field(fields, "warc-segment-total-length"),
    }


def _decode_block(header: dict, block: Iterable[bytes], kept_bytes: int | None) -> dict:
    """Decode and validate a record's block in one pass, returning its `status` and payload fields.

    Digests with an unknown algorithm are not verified. If `kept_bytes` is None, the payload is
    not retained.
    """
    if header["record_type"] == "revisit":
        return {"status": "ok"}
    algorithm, _, expected = header["digest"].lower().partition(":")
    hash_names = {"sha1", algorithm} & {"md5", "sha1", "sha256", "sha512"}
    hashers = {name: hashlib.new(name) for name in hash_names}
    chunks = []
    n_bytes = 0
    try:
        for chunk in decode_http_body(block) if header["is_http"] else block:
            n_bytes += len(chunk)
            for hasher in hashers.values():
                hasher.update(chunk)
            if n_bytes <= (kept_bytes or 0):
                chunks.append(chunk)
    except HttpFramingError:
        return {"status": "bad_framing"}
    if algorithm in hashers and not _digest_matches(
        expected, hashers[algorithm].digest()
    ):
        return {"status": "wrong_digest"}
    metadata = {
        "status": "ok",
        "payload_bytes": n_bytes,
        "payload_digest": hashers["sha1"].hexdigest(),
    }
    if kept_bytes is None:
        return metadata
    within_limit = n_bytes <= kept_bytes
    return metadata | (
        {"payload": b"".join(chunks)} if within_limit else {"status": "too_large"}
    )


def _digest_matches(expected: str, digest: bytes) -> bool:
    """Return whether `expected` is the lowercase hex or Base32 encoding of `digest`."""
    encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in encodings
