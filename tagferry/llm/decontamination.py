"""Finding and dropping training documents that quote the items of a benchmark.

Each item is cut into overlapping windows of words, which are searched as phrases in a positional
index of the corpus. Only built-in functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tagferry.llm.bloom import bloom_anti_join
from tagferry.llm.phrase_index import PhraseIndex, index_words
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel

WINDOW_WORDS = 10

# The words that some sorted, perhaps overlapping spans cover.
_COVERED_WORDS_SQL = """
    aggregate(
        spans,
        struct(0L AS covered, 0 AS reached),
        (so_far, span) -> struct(
            so_far.covered + greatest(span.end - greatest(span.start, so_far.reached), 0),
            greatest(span.end, so_far.reached)
        )
    ).covered
"""


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The distinct windows of items `(item_id, text)`: rows of `item_id`, `words`, `phrase_id`.

    An item with fewer words is one window, and one without words has none. Equal windows of
    different items share their `phrase_id`.
    """
    words = index_words(col("text"))
    items = benchmark.select(col("item_id").cast("string"), words.alias("all"))
    first = (
        f"explode(sequence(1, greatest(size(all) - {window_words} + 1, 1))) AS first"
    )
    windows = items.selectExpr("*", first).selectExpr(
        "item_id", f"slice(all, first, {window_words}) AS words"
    )
    return (
        windows.filter("size(words) > 0")
        .distinct()
        .withColumn("phrase_id", xxhash64("words"))
    )


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Report, for each indexed document, which windows of the benchmark occur in it.

    Texts of any length are searched whole, and a null text has no words. Rows that share a `doc_id`
    give one result, and so do repeated items. An item with a null id marks words but is not listed.
    Other columns are ignored. An empty benchmark leaves all documents clean, and an index of an
    empty table gives no rows.

    Args:
        slop: how far a word of a near match may be from its place; see `PhraseIndex.search`.

    Returns:
        `doc_id`, `n_words`, the `spans` of exact matches in words, `n_hit` (the words inside them),
        their `item_ids` as sorted strings, `contaminated` (whether there is one), and the
        `near_item_ids` of items that occur only with words inserted or swapped.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words), "windows")
    matches = materialize(index.search(_distinct_phrases(windows), slop), "matches")

    span = expr("struct(start, start + n_words AS end)")
    exact = matches.filter("displacement = 0").groupBy("doc_id")
    spans = exact.agg(sort_array(collect_set(span)).alias("spans"))
    items = (
        _quoted_items(matches, windows)
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_set(item_id) FILTER (WHERE displacement = 0)) AS item_ids"
            ),
            expr("sort_array(collect_set(item_id)) AS all_item_ids"),
        )
    )

    found = lookup_join(
        lookup_join(index.lengths(), spans, ["doc_id"]), items, ["doc_id"]
    )
    lists = {
        name: coalesce(name, array()) for name in ("spans", "item_ids", "all_item_ids")
    }
    return found.withColumns(lists).selectExpr(
        "doc_id",
        "n_words",
        "spans",
        f"{_COVERED_WORDS_SQL} AS n_hit",
        "item_ids",
        "size(spans) > 0 AS contaminated",
        "array_except(all_item_ids, item_ids) AS near_item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """The rows, with all their columns, of the documents that hold no window of the benchmark.

    Rows that share an id go together. Clean rows stay where they are and are not shuffled.
    """
    phrases = _distinct_phrases(build_benchmark_windows(benchmark, window_words))
    matches = PhraseIndex.build(documents).search(phrases, slop)
    contaminated = materialize(matches.select("doc_id").distinct(), "contaminated")
    return bloom_anti_join(documents, col("doc_id"), contaminated)


def _quoted_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows of `doc_id`, `item_id` and the least `displacement`, about one for each such pair.

    Many items may open with the same instruction, and many documents may quote it. Each of its
    windows would then pair them all. So the phrases that belong to the same items are merged into
    one `item_set`, known by a fingerprint of 128 bits, and a document meets each set only once.
    """
    owned = windows.filter("item_id IS NOT NULL").select("phrase_id", "item_id")
    halves = (
        bit_xor(xxhash64(lit(salt), "item_id")).alias(salt) for salt in ("high", "low")
    )
    phrases = owned.groupBy("phrase_id").agg(struct(*halves).alias("item_set"))
    phrases = materialize(phrases, "item-sets")
    examples = phrases.groupBy("item_set").agg(F.min("phrase_id").alias("phrase_id"))
    by_set = lookup_join(matches, phrases, ["phrase_id"], "inner").groupBy(
        "doc_id", "item_set"
    )
    quoted, members = run_in_parallel(
        matches.sparkSession,
        lambda: materialize(
            by_set.agg(F.min("displacement").alias("displacement")), "quoted"
        ),
        lambda: materialize(
            lookup_join(owned, examples, ["phrase_id"], "inner"), "members"
        ),
    )
    return salted_join(
        quoted, members, "item_set", split_left_by="doc_id", split_right_by="item_id"
    ).select("doc_id", "item_id", "displacement")


def _distinct_phrases(windows: DataFrame) -> DataFrame:
    return windows.select("phrase_id", "words").distinct()
