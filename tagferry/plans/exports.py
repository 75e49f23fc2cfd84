"""Shared input readers and transformations used by most jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tagferry.operators import changes, hits, objects
from tagferry.operators.dictionary import ClassificationDictionary
from tagferry.operators.entities import get_latest_dumps, flatten_dumps
from tagferry.operators.hits import AllowedTypes
from tagferry.operators.rejects import find_rejects
from tagferry.operators.state import all_items
from tagferry.runtime.caching import cached, warm_cache
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Inputs, Source
from tagferry.sources.schemas import prune_dump_schema

# Column metadata fields required for planning. Column labels are never migrated.
TAG_DETAILS = ("classifications",)
PLAN_DETAILS = ("raw_description", *TAG_DETAILS)


class Exports:
    """A job's input tables and the common DataFrames derived from them.

    The `details` arguments select the column metadata fields; see `tagferry.model.DETAIL_COLUMNS`.
    `column_guids` also includes each column's guid, which few jobs need.

    Args:
        root: include only hits under this path; defaults to all hits.
        allowed_types: include only hits of these types; defaults to all types with a handler.
        hit_seqs: include only hits whose `hit_seq` is in this DataFrame; defaults to all hits.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        root: str | None = None,
        allowed_types: AllowedTypes = None,
        hit_seqs: DataFrame | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs.of(source)
        self.types = self.inputs.types
        self.root = root
        self.allowed_types = allowed_types
        self.hit_seqs = hit_seqs

    @classmethod
    def of_level(cls, spark: SparkSession, source: Source, level: str) -> "Exports":
        """Create an instance restricted to hits at the given level."""
        level_by_type = Inputs.of(source).types.levels
        allowed_types = [name for name in level_by_type if level_by_type[name] == level]
        return cls(spark, source, allowed_types=allowed_types)

    def table(self, name: str) -> DataFrame:
        """Read an input table without filtering."""
        return self.inputs.read(self.spark, name)

    @cached_property
    def dictionary(self) -> ClassificationDictionary:
        """The lookup of classification display names."""
        return ClassificationDictionary(self.table("type_definitions"))

    def dumps(self, *details: str) -> DataFrame:
        """Read all fetch responses, including superseded and duplicate ones."""
        return self.inputs.read(self.spark, "entity_dumps", prune_dump_schema(details))

    def flat_dumps(self, *details: str) -> DataFrame:
        """Return the flattened entity from each fetch response."""
        return flatten_dumps(self.dumps(*details), self.types)

    def entities(self, *details: str, column_guids: bool = True) -> DataFrame:
        """Return the latest entity per guid, flattening first to reduce shuffle size."""
        return get_latest_dumps(
            flatten_dumps(self.dumps(*details), self.types, column_guids)
        )

    def entities_of(
        self, entity_ids: DataFrame, *details: str, column_guids: bool = True
    ) -> DataFrame:
        """Return the latest entity per requested `id`. Pre-shuffle pruning may keep a few extra."""
        dumps = hits.prune_dumps(self.dumps(*details), entity_ids)
        return get_latest_dumps(flatten_dumps(dumps, self.types, column_guids))

    def source_containers(self) -> DataFrame:
        """Return the catalogs, schemas and tables in the dumps, regardless of search hits."""
        return objects.source_containers(self.entities(column_guids=False))

    def source_tables(self, *details: str) -> DataFrame:
        """Return the tables in the dumps, each with its nested `columns`."""
        return objects.source_tables(self.entities(*details, column_guids=False))

    def source_objects(self, *details: str) -> DataFrame:
        """Return all objects in the dumps, with columns exploded into separate rows."""
        return objects.source_objects(self.entities(*details, column_guids=False))

    def hit_outcomes(self) -> DataFrame:
        """Return all hits in scope with their routing `outcome`."""
        return hits.route(self._hits_in_scope(), self.allowed_types, self.types)

    def routed_hits(self) -> DataFrame:
        """Return the successfully routed hits with their `level`."""
        return hits.routed_hits(self._hits_in_scope(), self.allowed_types, self.types)

    def resolved_hits(self, *details: str, column_guids: bool = False) -> DataFrame:
        """Join each routed hit to its latest entity."""
        routed_hits = self.routed_hits()
        includes_tables = self.types.table in hits.get_routed_types(
            self.allowed_types, self.types
        )
        if self.root is not None or self.hit_seqs is not None or not includes_tables:
            return self.resolve_some(routed_hits, *details, column_guids=column_guids)
        return hits.resolve_entities(
            routed_hits, self.entities(*details, column_guids=column_guids)
        )

    def resolve_some(
        self, routed_hits: DataFrame, *details: str, column_guids: bool = False
    ) -> DataFrame:
        """Join the given hits to their latest entities, pruning other dumps before the shuffle."""
        entities = self.entities_of(routed_hits, *details, column_guids=column_guids)
        return hits.resolve_entities(routed_hits, entities)

    def assets(self, *details: str, column_guids: bool = False) -> DataFrame:
        """Return the objects that the routed hits resolve to, one row per hit and object."""
        return objects.extract_hit_assets(
            self.resolved_hits(*details, column_guids=column_guids)
        )

    def assets_and_dictionary(
        self, *details: str
    ) -> tuple[DataFrame, ClassificationDictionary]:
        """Build the assets and dictionary in parallel, as each triggers a small Spark job."""
        return run_in_parallel(
            self.spark, lambda: self.assets(*details), lambda: self.dictionary
        )

    def changes(self) -> DataFrame:
        """Return the change plan, with one row per statement."""
        return changes.plan_changes(*self.assets_and_dictionary(*PLAN_DETAILS))

    @contextmanager
    def changes_and_rejects(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the change plan and rejects. Caching avoids rereading dumps within the context."""
        with cached(self.resolved_hits(*PLAN_DETAILS)) as resolved:

            def build_outputs() -> tuple[DataFrame, DataFrame]:
                plan = changes.plan_changes(
                    objects.extract_hit_assets(resolved), self.dictionary
                )
                return plan, find_rejects(resolved, self.dictionary)

            outputs, _ = run_in_parallel(
                self.spark, build_outputs, lambda: warm_cache(resolved)
            )
            yield outputs

    def tag_changes(self) -> DataFrame:
        """Return the planned tag changes."""
        return changes.plan_tag_changes(*self.assets_and_dictionary(*TAG_DETAILS))

    def comment_changes(self) -> DataFrame:
        """Return the planned comment changes."""
        return changes.plan_comment_changes(self.assets("raw_description"))

    def writes(self) -> DataFrame:
        """Return the change plan, with one row per tag or comment to write."""
        return changes.to_writes(self.changes())

    def target_items(self) -> DataFrame:
        """Return the target's existing tags and comments."""
        return all_items(self.table("target_tags"), self.table("target_comments"))

    def _hits_in_scope(self) -> DataFrame:
        root_hits = hits.filter_by_root(self.table("search_hits"), self.root)
        return (
            root_hits
            if self.hit_seqs is None
            else root_hits.join(self.hit_seqs, "hit_seq", "left_semi")
        )


class RecrawledExports(Exports):
    """Exports that also include the dumps from a second crawl, `recrawl_dumps`, if present."""

    def dumps(self, *details: str) -> DataFrame:
        """Union the responses from both crawls. The second crawl wins timestamp ties.

        Each crawl numbers its dumps independently, so `dump_seq` becomes a struct of the crawl
        index and the original sequence number.
        """
        initial_dumps = super().dumps(*details)
        if not self.inputs.has(self.spark, "recrawl_dumps"):
            return initial_dumps
        recrawl_dumps = self.inputs.read(
            self.spark, "recrawl_dumps", prune_dump_schema(details)
        )
        initial_dumps, recrawl_dumps = (
            dumps.withColumn(
                "dump_seq", struct(lit(crawl_index).alias("crawl"), "dump_seq")
            )
            for crawl_index, dumps in enumerate([initial_dumps, recrawl_dumps])
        )
        return initial_dumps.union(recrawl_dumps)
