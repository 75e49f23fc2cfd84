"""Incremental planning: plan only the entities changed by a later export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sha2, sort_array, struct, to_json

from tagferry.model import ITEM_KEY, PLAN_ORDER, SourceTypes
from tagferry.operators.changes import plan_changes, to_writes
from tagferry.operators.dictionary import ClassificationDictionary
from tagferry.operators.entities import get_latest_dumps, flatten_dumps, with_guid
from tagferry.operators.hits import prune_dumps
from tagferry.operators.objects import extract_hit_assets
from tagferry.operators.rejects import find_rejects
from tagferry.runtime.scratch import materialize


@dataclass(frozen=True)
class Delta:
    """Incoming entities that supersede the stored ones. Each is treated as a hit of its own type.

    Attributes:
        winners: each entity's `hit_seq` (its `dump_seq`) and its flattened `incoming` and `stored`
            versions. `stored` is null if the guid is new.
        changed: the `hit_seq`, `guid` and `action` of entities that are new or whose writes differ.
    """

    winners: DataFrame
    changed: DataFrame
    dictionary: ClassificationDictionary

    @classmethod
    def between(
        cls,
        stored: DataFrame,
        incoming: DataFrame,
        dictionary: ClassificationDictionary,
        types: SourceTypes,
    ) -> "Delta":
        """Diff two dump tables. Stored dumps with no incoming match are pruned before the shuffle."""
        pruned_stored = prune_dumps(
            stored, with_guid(incoming).selectExpr("guid AS id")
        )
        latest_incoming, latest_stored = (
            flatten_dumps(get_latest_dumps(dumps), types).selectExpr(
                "guid", f"struct(*) AS {side}"
            )
            for side, dumps in (("incoming", incoming), ("stored", pruned_stored))
        )
        is_newer = "stored IS NULL OR incoming.fetched_at >= stored.fetched_at"
        newer = latest_incoming.join(
            latest_stored.hint("merge"), "guid", "left"
        ).filter(is_newer)
        upserts = materialize(
            newer.selectExpr("incoming.dump_seq AS hit_seq", "*"), "winners"
        )

        comparison = upserts.selectExpr(
            "hit_seq",
            "guid",
            "if(stored.guid IS NULL, 'inserted', 'updated') AS action",
        )
        updates = upserts.filter("stored.guid IS NOT NULL")
        for side in ("incoming", "stored"):
            writes = to_writes(
                plan_changes(extract_hit_assets(_as_hits(updates, side)), dictionary)
            )
            comparison = comparison.join(_hash_writes(writes, side), "hit_seq", "left")
        changed = comparison.filter("action = 'inserted' OR NOT incoming <=> stored")
        return cls(
            upserts,
            materialize(changed.drop("incoming", "stored"), "changed"),
            dictionary,
        )

    def changes(self) -> DataFrame:
        """Return the full plan for each changed entity, with one row per statement."""
        changed_entities = self.winners.join(self.changed, "hit_seq", "left_semi")
        return plan_changes(
            extract_hit_assets(_as_hits(changed_entities, "incoming")), self.dictionary
        )

    def writes(self) -> DataFrame:
        """Return the plan as one row per tag or comment, with the entity's `guid` and `action`."""
        writes = to_writes(self.changes())
        enriched = writes.join(self.changed, "hit_seq", "left")
        return enriched.select("guid", "action", *writes.columns)

    def rejects(self) -> DataFrame:
        """Return the input validation errors for all entities in `winners`, changed or not."""
        return find_rejects(_as_hits(self.winners, "incoming"), self.dictionary)


def _as_hits(upserts: DataFrame, side: str) -> DataFrame:
    entities = upserts.select("hit_seq", f"{side}.*").filter("own_level IS NOT NULL")
    return entities.selectExpr("guid AS id", "own_level AS level", "*")


def _hash_writes(writes: DataFrame, output_column: str) -> DataFrame:
    """Hash each hit's writes in plan order. They come from a single dump, so they fit in one row."""
    write = struct(*PLAN_ORDER, struct(*ITEM_KEY, "kind", "value").alias("effect"))
    effects = sort_array(collect_list(write))["effect"]
    return writes.groupBy("hit_seq").agg(
        sha2(to_json(effects), 256).alias(output_column)
    )
