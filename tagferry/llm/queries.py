"""Report queries that each apply one operator to a whole table, usually from a corpus folder."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
)

from tagferry.llm.chat import format_conversations, masked_text, parse_turns
from tagferry.llm.chat_template import text_parts
from tagferry.llm.decontamination import find_contamination
from tagferry.llm.documents import read_table
from tagferry.llm.html_extraction import extract_main_text
from tagferry.llm.language import identify_languages, train_language_model
from tagferry.llm.license_templates import COMMON_NAMES
from tagferry.llm.licenses import scan_licenses
from tagferry.llm.minhash import SimilarityConfig
from tagferry.llm.near_duplicates import group_near_duplicates
from tagferry.llm.packing import pack_documents
from tagferry.llm.periodic_runs import find_periodic_runs
from tagferry.llm.phrase_index import PhraseIndex
from tagferry.llm.pii import CORE_RECOGNIZERS, find_pii
from tagferry.llm.quality import evaluate_quality
from tagferry.llm.url_filter import UrlFilter
from tagferry.llm.vector_codes import encode_vectors, is_finite_vector, train_codebooks
from tagferry.llm.warc_reader import index_warc, resolve_revisits
from tagferry.llm.warc_writer import WarcLayout, write_warc
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize, new_scratch_path


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document chunk in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession,
    folder: str,
    archive_dir: str | None = None,
    segment_bytes: int = 16 << 10,
) -> DataFrame:
    """Write all pages to WARC, read the archives back, and return a summary of each page's record.

    A revisit record has the size and SHA-1 digest of its original, whose id is in `refers_to`.
    Without `archive_dir`, the archives are written to scratch space.
    """
    path = archive_dir or new_scratch_path(spark, "warc")
    pages = read_table(spark, folder, "pages")
    suffix = ".warc.gz" if archive_dir else None
    write_warc(pages, path, WarcLayout(segment_bytes=segment_bytes), suffix=suffix)
    payload_columns = "payload_bytes", "payload_digest"
    records = index_warc(spark, path).drop("url", "date", "file")
    return resolve_revisits(
        materialize(records, "records"), payload_columns
    ).selectExpr(
        "page_id",
        *payload_columns,
        "record_type",
        "original_page_id AS refers_to",
        "n_segments",
        "status",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, formatted as `kind:start:end`.

    Email addresses, IP addresses, card numbers and phone numbers are also counted, and their spans
    are hashed into `base_sha256` so that two scans can be compared.
    """
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    return find_pii(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, folder, "documents"), similarity)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document mentions, and its highest match score.

    The columns `n_base` to `base_labels` cover only name-only matches of the most common licenses:
    the match count, the first and last word positions, and the distinct labels.
    """
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    name_matches_sql = (
        f"filter(licenses, found -> found.template < {len(COMMON_NAMES)}) AS named"
    )
    return scanned.selectExpr("*", name_matches_sql).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0) AS score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, its tokenizer fertility, and whether it is kept."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "script",
            "chars_per_token",
            "byte_share",
            "token_variety",
        ),
        array_join("out_of_band", ",").alias("out_of_band"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each text-only conversation as training text, with its loss mask spans."""
    messages = read_table(spark, folder, "conversations")
    return format_conversations(messages.withColumn("parts", text_parts(col("text"))))


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Hash the content parsed back from each formatted conversation, to verify a chat template."""
    return digest_conversations(read_table(spark, folder, "conversations"))


def digest_conversations(messages: DataFrame) -> DataFrame:
    """Format messages `(conv_id, turn, role, text)`, and hash only the output and its loss mask.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars` and
    `loss_sha256` cover all text in the loss mask. The built-in SHA-256 takes a single value, so a
    conversation's formatted text is collected into one row, once, and must fit in a task's memory.
    """
    segments = format_conversations(
        messages.withColumn("parts", text_parts(col("text")))
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(struct("segment", "text", "loss_spans"))).alias(
            "segments"
        ),
        F.sum(length("text")).alias("formatted_chars"),
    )
    turns = flatten(transform("segments", lambda segment: parse_turns(segment["text"])))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.content, lit(""))
    )
    loss_texts = transform(
        "segments", lambda segment: masked_text(segment["text"], segment["loss_spans"])
    )
    parsed = conversations.withColumns(
        {"lines": lines, "trained": array_join(loss_texts, "")}
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with its blocks joined by spaces."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    texts = extracted.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched.

    `items_sha256` hashes the ids of those items, and `n_near_items` counts additional items that
    appear only as near matches.
    """
    index = PhraseIndex.build(read_table(spark, folder, "documents"))
    return find_contamination(index, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third."""
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1").alias("held_out")
    documents = read_table(spark, folder, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "bigint(size(language_spans)) AS n_spans",
    )


def text_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the periodic word runs in each document, including the most repetitive one."""
    return summarize_loops(read_table(spark, folder, "documents"))


def summarize_loops(documents: DataFrame) -> DataFrame:
    """Return each document's `n_runs` and its run with the highest exponent (length / period).

    Ties go to the run that starts first, and `exponent_milli` is the exponent in thousandths.
    `runs_sha256` hashes all runs as lines of `start,length,period`, and `collapsed_sha256` hashes
    the text with their repeats removed.
    """
    max_exponent_run_sql = """
        reduce(runs, get(runs, 0), (best, run) ->
            if(run.length * best.period > best.length * run.period, run, best)
        ) AS tightest
    """
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    scanned = find_periodic_runs(documents.select("doc_id", "text"))
    return scanned.selectExpr("*", max_exponent_run_sql).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "tightest.*",
        "1000 * tightest.length div tightest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked using the folder's `url_rules` and `listed_urls`."""
    tables = (
        read_table(spark, folder, name)
        for name in ("pages", "url_rules", "listed_urls")
    )
    return classify_page_urls(*tables)


def classify_page_urls(
    pages: DataFrame, rules: DataFrame, listed_urls: DataFrame
) -> DataFrame:
    """Return each page's `host`, `path`, matching `rule` (if any), `verdict` and `listed` flag."""
    classified = UrlFilter.build(rules, listed_urls).judge(
        pages.select("page_id", "url")
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each finite embedding to a hex code, using eight codebooks of sixteen entries each.

    `error` is the squared quantization error, and `label_error` is its sum over all vectors with
    the same label, or null on 64-bit overflow. `codebooks_sha256` hashes all codebook entries.
    """
    vectors = read_table(spark, folder, "embeddings").filter(
        is_finite_vector("embedding")
    )
    codebooks = train_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    codes = materialize(encoded, "codes")
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return lookup_join(
        codes, materialize(label_errors, "label-errors"), ["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
