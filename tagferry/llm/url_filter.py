"""Filter web pages by URL against lists of any size, using only built-in Spark functions.

There are two kinds of entries. A *rule* allows or blocks a host and its subdomains under a path
prefix, and a *listed URL* blocks all URLs with the same canonical form. Both become keys of one
blocked Bloom filter. Each URL probes it, without a shuffle, with its canonical form and with the
hosts and prefixes that a rule could have. Only candidate matches go on to an exact hash join with
the entries, which removes the false positives.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from tagferry.functions.names import unique_column_name
from tagferry.functions.text import ascii_lower, count_character
from tagferry.llm.bloom import (
    DEFAULT_FILTER_SIZE,
    BlockedBloom,
    BloomFilterSize,
    bloom_anti_join,
)
from tagferry.llm.urls import canonical_url, url_host, url_path
from tagferry.operators.joins import salted_join
from tagferry.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Broadcast the entries up to this total size; use a shuffle join above it.
MAX_BROADCAST_BYTES = 16 << 20

# Hash table overhead per entry, excluding its key and rule.
_ENTRY_BYTES = 100


@dataclass(frozen=True)
class UrlFilter:
    """An index of rules and listed URLs that can be reused to filter any number of tables.

    Attributes:
        entries: a materialized table of each distinct `key` with its `ruling`.
        n_bytes: the estimated in-memory size of the entries.
        host_labels, path_lengths: the rules' distinct host label counts and path lengths. There are
            few, since k distinct values require rules totaling at least k * k / 2 characters.
    """

    entries: DataFrame
    n_bytes: int
    host_labels: Sequence[int]
    path_lengths: Sequence[int]
    bloom: BlockedBloom
    size: BloomFilterSize

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        listed_urls: DataFrame,
        size: BloomFilterSize = DEFAULT_FILTER_SIZE,
    ) -> "UrlFilter":
        """Index rules `(host, path, verdict)` and the `url` of each page to block.

        A null path is treated as empty, and any verdict other than 'allow' blocks. Entries are
        deduplicated, and a rule given with both verdicts blocks. Entries with a null or empty host
        or URL are ignored, as are other columns. Either table may be empty.
        """
        entries = _rule_entries(rules).union(_url_entries(listed_urls))
        entries = materialize(
            entries.groupBy("key").agg(F.max("ruling").alias("ruling")), "urls"
        )
        is_rule = col("ruling.rule").isNotNull()
        n_bytes, host_labels, path_lengths = entries.agg(
            F.sum(
                2 * octet_length(concat_ws("", "key.host", "key.rest")) + _ENTRY_BYTES
            ),
            collect_set(when(is_rule, _count_host_labels("key.host"))),
            collect_set(when(is_rule, length("key.rest"))),
        ).first()
        host_keys = entries.filter(is_rule).select(_key(host=col("key.host")))
        bloom = BlockedBloom.build(entries.select("key").union(host_keys), size)
        return cls(entries, n_bytes or 0, host_labels, path_lengths, bloom, size)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UrlFilter":
        """Load a saved filter without rereading or rehashing its source lists."""
        layout = json.loads(spark.read.text(f"{path}/layout").first()[0])
        entries = spark.read.parquet(f"{path}/entries")
        n_blocks = layout.pop("n_blocks")
        blocks = spark.read.parquet(f"{path}/blocks") if n_blocks else None
        bloom = BlockedBloom(blocks, n_blocks, entries.schema["key"].dataType)
        return cls(
            entries, bloom=bloom, size=BloomFilterSize(**layout.pop("size")), **layout
        )

    def save(self, path: str) -> None:
        """Write the filter to a new folder, so that a large list is indexed once for all crawls.

        The layout metadata is written last, so an incomplete save cannot be opened.
        """
        self.entries.write.parquet(f"{path}/entries")
        if self.bloom.blocks is not None:
            self.bloom.blocks.write.parquet(f"{path}/blocks")
        layout = {
            "n_bytes": self.n_bytes,
            "host_labels": self.host_labels,
            "path_lengths": self.path_lengths,
            "n_blocks": self.bloom.n_blocks,
            "size": asdict(self.size),
        }
        one_row = self.entries.sparkSession.range(0, 1, numPartitions=1)
        one_row.select(lit(json.dumps(layout))).write.text(f"{path}/layout")

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add `host`, `path`, `rule`, `listed` and `verdict` columns based on each row's `url`.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
        longest matching rule decides the verdict, with ties going to the longer host. If no rule
        matches, a URL is blocked if it is listed and allowed otherwise.

        URLs are never truncated. One that is null or has no `://` gets an empty host and path, and
        no rule. All rows are kept, including duplicates, and empty input returns no rows. Output
        columns replace input columns of the same name. Rows without a hit are not shuffled.
        """
        url = col("url")
        join_key_col = unique_column_name(pages, "url")
        ruling_col = unique_column_name(pages, "ruling")
        rulings = materialize(self._rulings(pages), "rulings")
        bloom = BlockedBloom.build(rulings.select("url"), self.size)
        candidates = bloom.possible(pages, url)
        unmatched = bloom.ruled_out(pages, url)
        joined = candidates.join(
            rulings.toDF(join_key_col, ruling_col), url == col(join_key_col), "left"
        ).drop(join_key_col)
        combined = joined.unionByName(unmatched, allowMissingColumns=True)
        return combined.withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "rule": col(ruling_col)["rule"],
                "listed": col(ruling_col)["listed"].eqNullSafe(True),
                "verdict": when(col(ruling_col)["blocks"], BLOCK).otherwise(ALLOW),
            }
        ).drop(ruling_col)

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Return the rows that `judge` allows, unchanged. Very few allowed rows are shuffled."""
        blocked = materialize(
            self._rulings(pages).filter("ruling.blocks").select("url"), "blocked"
        )
        return bloom_anti_join(pages, col("url"), blocked, self.size)

    def _rulings(self, pages: DataFrame) -> DataFrame:
        """Return each distinct `url` that matches an entry, with its highest-priority `ruling`."""
        candidates = self.bloom.possible(self._probes(pages), col("key"))
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            matches = candidates.join(broadcast(self.entries), "key")
        else:
            # Salt the join to handle skew: a single rule can match a third of the web.
            matches = salted_join(
                candidates,
                self.entries,
                "key",
                split_left_by="url",
                strategy="shuffle_hash",
            )
        is_listed = bool_or(isnull("ruling.rule"))
        return matches.groupBy("url").agg(
            F.max("ruling").withField("listed", is_listed).alias("ruling")
        )

    def _probes(self, pages: DataFrame) -> DataFrame:
        """Expand each `url` into every lookup `key` that a matching entry could have."""
        urls = pages.select("url").filter("url IS NOT NULL")
        parts = urls.select(
            "url", url_host("url").alias("host"), url_path("url").alias("path")
        )
        domains = (
            parts.withColumn("n", explode(lit(self.host_labels).cast("array<int>")))
            .filter(col("n") <= _count_host_labels("host"))
            .withColumn("host", expr("substring_index(host, '.', -n)"))
        )
        prefixes = (
            self.bloom.possible(domains, _key(host=col("host")))
            .withColumn("n", explode(lit(self.path_lengths).cast("array<int>")))
            .filter("n <= length(path)")
            .select("url", _key(col("host"), left("path", "n")))
        )
        return prefixes.union(urls.select("url", _key(rest=canonical_url("url"))))


def _rule_entries(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    blocks = ~col("verdict").eqNullSafe(ALLOW)
    ruling = _verdict_struct(concat(host, path), length(host), blocks)
    return rules.filter(host != "").select(_key(host, path), ruling)


def _url_entries(listed_urls: DataFrame) -> DataFrame:
    ruling = _verdict_struct(lit(None).cast("string"), lit(0), lit(True))
    return listed_urls.filter("trim(url) != ''").select(
        _key(rest=canonical_url("url")), ruling
    )


def _key(host: Column | None = None, rest: Column | None = None) -> Column:
    """Build a lookup key: both fields for a rule, `host` for a rule's host, `rest` for a URL."""
    fields = {"host": host, "rest": rest}
    columns = (lit(value).cast("string").alias(name) for name, value in fields.items())
    return struct(*columns).alias("key")


def _verdict_struct(rule: Column, host_length: Column, blocks: Column) -> Column:
    """Build an entry's `ruling`. The maximum takes priority; one without a rule sorts lowest."""
    return struct(
        length(rule).alias("length"),
        host_length.alias("host_length"),
        blocks.alias("blocks"),
        rule.alias("rule"),
    ).alias("ruling")


def _count_host_labels(host: str) -> Column:
    return count_character(host, ".") + 1
