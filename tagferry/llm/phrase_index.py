"""A positional inverted index, built and queried using only built-in Spark functions.

The index is a Parquet table of postings `(term, doc_id, position)`, where a term is the 64-bit hash
of a word. Each task sorts the postings in its partition by term and writes them as a segment.
Building the index therefore needs no shuffle, and frequent words are spread across all segments.

A search intersects the postings of each phrase's two rarest words, then looks up the other words
only around the remaining candidate positions. Postings of common words are therefore scanned but
rarely shuffled.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from tagferry.llm.bloom import BlockedBloom
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.operators.membership import bloom_prefilter
from tagferry.runtime.scratch import materialize, new_scratch_path

# A word is a sequence of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases are broadcast up to this total word count; above it, a shuffle join is used.
MAX_BROADCAST_WORDS = 1_000_000

# Postings are joined by position block so that a long, repetitive text does not create a hot key.
_BLOCK_WORDS = 64

# Appended after the last word of each document, so its position equals the document's length.
_END_SENTINEL = ""


def index_words(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters. A null text yields an empty array."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """The persisted postings of a corpus, reusable across searches."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index documents `(doc_id, text)` into a new directory, or scratch storage by default.

        Rows that share an id, including null, are indexed as one document with overlapping
        positions.
        """
        spark = documents.sparkSession
        path = path or new_scratch_path(spark, "phrase-index")
        with_sentinel = array_append(index_words(col("text")), _END_SENTINEL)
        words = documents.select(
            "doc_id", posexplode(with_sentinel).alias("position", "word")
        )
        postings = words.select(xxhash64("word").alias("term"), "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every document."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of phrases `(phrase_id, words)`. Phrase ids must be unique.

        Each occurrence of the rarest word determines the expected positions of the other words.
        The phrase matches if every word is within `slop` of its expected position.

        Returns:
            `doc_id`, `phrase_id`, the implied `start`, the phrase's `n_words`, and `displacement`
            (the maximum distance of any word from its expected position; 0 for an exact match).
        """
        plans = materialize(self._rarest_first(phrases), "phrase-plans")
        n_words = plans.agg(F.sum(size("slots"))).first()[0] or 0
        use_broadcast = n_words <= MAX_BROADCAST_WORDS
        starts = materialize(self._starts(plans, slop, use_broadcast), "phrase-starts")

        candidates = starts.join(
            broadcast(plans) if use_broadcast else plans.hint("merge"), "phrase_id"
        )
        slots = candidates.selectExpr(
            "*", "size(slots) AS n_words", "inline(slots)"
        ).drop("slots")
        expected = _explode_candidate_blocks(slots, slop)
        block_key = struct("doc_id", "block")
        blocks = materialize(
            expected.select(block_key.alias("key")).distinct(), "phrase-blocks"
        )
        block_postings = BlockedBloom.build(blocks).possible(self._blocked(), block_key)
        nearby_postings = bloom_prefilter(
            block_postings, col("term"), plans.select(explode("slots.term"))
        )
        occurrence_keys = "doc_id", "phrase_id", "start", "n_words"
        return (
            _join_postings(expected, nearby_postings, slop, "inner")
            .groupBy(*occurrence_keys, "offset")
            .agg(expr("min(abs(position - start - offset)) AS shift"))
            .groupBy(*occurrence_keys)
            .agg(count("*").alias("n_found"), F.max("shift").alias("displacement"))
            .filter("n_found = n_words")
            .drop("n_found")
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase as `slots` of `term` and `offset`, sorted by ascending frequency.

        Phrases containing a word that is not in the index are dropped.
        """
        words = phrases.selectExpr("phrase_id", "posexplode(words) AS (offset, word)")
        slots = words.select("phrase_id", "offset", xxhash64("word").alias("term"))
        query_postings = bloom_prefilter(
            self.postings, col("term"), slots.select("term")
        )
        slots_with_counts = lookup_join(
            slots, query_postings.groupBy("term").count(), ["term"]
        )
        sorted_slots = sort_array(collect_list(struct("count", "offset", "term")))
        plans = slots_with_counts.groupBy("phrase_id").agg(sorted_slots.alias("slots"))
        return plans.filter("slots[0].count IS NOT NULL")

    def _starts(self, plans: DataFrame, slop: int, use_broadcast: bool) -> DataFrame:
        """Find candidate start positions where a phrase's two rarest words match within `slop`."""
        anchors = plans.selectExpr(
            "slots[0].term AS term",
            "phrase_id",
            "slots[0].offset AS anchor_offset",
            "coalesce(get(slots, 1), slots[0]) AS second",
        )
        if use_broadcast:
            anchor_matches = self.postings.join(broadcast(anchors), "term")
        else:
            anchor_postings = bloom_prefilter(
                self.postings, col("term"), anchors.select("term")
            )
            anchor_matches = salted_join(
                anchor_postings,
                anchors,
                "term",
                split_left_by="doc_id",
                split_right_by="phrase_id",
            )
        second_terms = anchor_matches.selectExpr(
            "doc_id", "phrase_id", "position - anchor_offset AS start", "second.*"
        )
        second_postings = bloom_prefilter(
            self._blocked(), col("term"), anchors.select("second.term")
        )
        matches = _join_postings(
            _explode_candidate_blocks(second_terms, slop), second_postings, slop, "semi"
        )
        return matches.select("doc_id", "phrase_id", "start").distinct()

    def _blocked(self) -> DataFrame:
        return self.postings.selectExpr("*", f"position div {_BLOCK_WORDS} AS block")


def _explode_candidate_blocks(expected: DataFrame, slop: int) -> DataFrame:
    """Explode each expected word into one row per position block that could contain it."""
    first, last = (
        f"(start + offset + {shift}) div {_BLOCK_WORDS}" for shift in (-slop, slop)
    )
    return expected.selectExpr("*", f"explode(sequence({first}, {last})) AS block")


def _join_postings(
    expected: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join expected words to the postings within `slop` of `start + offset`."""
    renamed = postings.withColumnsRenamed(
        {"term": "found", "doc_id": "in_doc", "block": "in_block"}
    )
    condition = f"""
        term = found AND doc_id <=> in_doc AND block = in_block
        AND abs(position - start - offset) <= {slop}
    """
    return expected.join(renamed.hint("merge"), expr(condition), how)
