"""Write web pages to WARC archives.

Records are serialized on the executors and written by Spark's built-in file writer, so any file
system Spark supports can be used, and output from failed or duplicate task attempts is never visible.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, unhex

from tagferry.llm.batches import prepare_workers
from tagferry.llm.bloom import BlockedBloom
from tagferry.llm.warc_format import build_http_response, encode_gzip_record
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import get_shuffle_partitions

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")

# Spark's text writer appends a separator to each row. A gzip member under 16 MiB ends in a zero byte
# (the high byte of its size), so that byte is stripped before writing and the separator restores it.
_MEMBER_TERMINATOR = "\0"
_MAX_SEGMENT_BYTES = 8 << 20


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds for WARC output.

    Attributes:
        min_revisit_bytes: payloads of at least this size are deduplicated.
        segment_bytes: larger blocks are split into a first segment and continuation records.
        chunk_bytes: chunk size for HTTP chunked transfer encoding.
        file_bytes: approximate limit on the total uncompressed block size per file.
    """

    min_revisit_bytes: int = 1000
    segment_bytes: int = 512 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 8 << 30

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= min(_MAX_SEGMENT_BYTES, self.file_bytes):
            raise ValueError(
                "A segment needs between one byte and 8 MiB, and must fit a file."
            )
        if self.chunk_bytes < 1:
            raise ValueError("A chunk needs at least one byte.")


DEFAULT_LAYOUT = WarcLayout()


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout = DEFAULT_LAYOUT,
    date: datetime | None = None,
    suffix: str | None = ".warc.gz",
) -> None:
    """Write one record per `(page_id, url, html)` row to gzipped WARC files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. When pages share a payload of at
    least `layout.min_revisit_bytes`, the page with the highest id is written as a response and the
    rest as revisits of it. Null ids sort lowest and are omitted from the header. Null URLs become
    `about:invalid`, and spaces and control characters in URLs are percent-encoded. Duplicate rows
    produce duplicate records with the same record id. Other columns are ignored, and empty input
    produces an empty archive.

    Only digests and the pages that become revisits are shuffled.

    Args:
        suffix: output file extension. Executors rename the files through Arrow's file system API,
            which requires a copy on object stores. If None, the files keep Spark's `.txt` extension,
            which `read_warc` also accepts.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch[start : start + 256].to_pylist()
                members = [
                    _strip_terminator(m)
                    for row in rows
                    for m in _build_gzip_members(row, layout, warc_date)
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    records = _deduplicate_payloads(pages, layout.min_revisit_bytes)
    members = records.mapInArrow(serialize, "member binary")
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_bytes // layout.segment_bytes)
    writer.text(output_dir, compression="none", lineSep=_MEMBER_TERMINATOR)
    if suffix:
        _rename_part_files(spark, output_dir, suffix)


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page` (id, URL and digest), `payload` and, for revisits, the `original` page."""
    payload = coalesce("html", lit("")).cast("binary")
    page = struct("page_id", "url", unhex(sha2(payload, 256)).alias("digest"))
    records = pages.select(page.alias("page"), payload.alias("payload"))

    large_pages = materialize(
        records.filter(length("payload") >= min_bytes).select("page"), "digests"
    )
    digests = large_pages.select("page", "page.digest")
    originals = digests.groupBy("digest").agg(
        F.max("page").alias("original"), F.min("page").alias("first")
    )
    duplicates = lookup_join(
        digests, originals.filter("first != original"), ["digest"], "inner"
    )
    revisits = materialize(
        duplicates.filter("page != original").select("page", "original").distinct(),
        "revisits",
    )

    bloom = BlockedBloom.build(revisits.select("page"))
    candidates = bloom.possible(records, col("page")).join(revisits, "page", "left")
    return candidates.unionByName(
        bloom.ruled_out(records, col("page")), allowMissingColumns=True
    )


def _build_gzip_members(
    row: dict, layout: WarcLayout, warc_date: str
) -> Iterator[bytes]:
    page = row["page"]
    payload = row["payload"]
    original = row["original"]
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": _target_uri(page)}
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
        yield encode_gzip_record(headers | revisit_headers, b"")
        return

    headers["Content-Type"] = "application/http; msgtype=response"
    block = build_http_response(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        segment_headers = {
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None
        }
        fields = (
            headers if segment_number == 1 else continuation_headers
        ) | segment_headers
        yield encode_gzip_record(fields, block[offset : offset + layout.segment_bytes])


def _record_id(page: dict, segment_number: int = 1) -> str:
    """Return a deterministic record id, so revisits can reference a page without a lookup."""
    name = f"{page['page_id']} {page['digest'].hex()} {segment_number} {page['url']!r}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    url = UNKNOWN_URL if page["url"] is None else page["url"]
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url)


def _strip_terminator(member: bytes) -> bytes:
    if not member.endswith(_MEMBER_TERMINATOR.encode()):
        raise ValueError("The fields of a record are longer than 8 MiB.")
    return member[:-1]


def _rename_part_files(spark: SparkSession, output_dir: str, suffix: str) -> None:
    """Rename the part files in parallel. Retried tasks skip files that are already renamed."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
                if file_system.get_file_info(path).is_file:
                    file_system.move(path, path.removesuffix(".txt") + suffix)
            yield batch

    part_files = (
        spark.read.format("binaryFile").load(output_dir).select("_metadata.file_path")
    )
    repartitioned = materialize(part_files, "archives").repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    repartitioned.mapInArrow(rename, part_files.schema).write.format("noop").mode(
        "append"
    ).save()
