"""The dictionary from technical classification names to display names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, transform

from tagferry.functions.collections import constant_lookup
from tagferry.operators.joins import lookup_join

# A dictionary within both limits travels with the plan. A larger one is joined.
MAX_INLINE_NAMES = 10_000
MAX_INLINE_CHARACTERS = 1_000_000


def flatten_definitions(type_definitions: DataFrame) -> DataFrame:
    """One row per classification definition of each export, with its position there."""
    return type_definitions.selectExpr(
        "export_id", "posexplode(classificationDefs) AS (def_pos, definition)"
    ).selectExpr(
        "export_id",
        "def_pos",
        "definition.name",
        "definition.description",
        "definition.options IS NOT NULL AS has_options",
        "definition.options.displayName AS option_name",
        "definition.superTypes AS super_types",
    )


def get_latest_definitions(type_definitions: DataFrame) -> DataFrame:
    """Each name's last definition, with its `display_name` and the count `n_definitions`.

    A definition with options takes its display name from them and never from its description, even
    if they hold none.
    """
    definition = """
        struct(
            export_id,
            def_pos,
            if(has_options, option_name, description) AS display_name,
            super_types
        )
    """
    return (
        flatten_definitions(type_definitions)
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            expr(f"max({definition}) AS definition"), expr("count(*) AS n_definitions")
        )
        .selectExpr("name", "definition.*", "n_definitions")
    )


def get_display_names(type_definitions: DataFrame) -> DataFrame:
    """One row of `type_name` and `display_name` for each defined name."""
    return get_latest_definitions(type_definitions).selectExpr(
        "name AS type_name", "display_name"
    )


class ClassificationDictionary:
    """Resolves the names in lists of classifications.

    Creating one runs a small job that checks its size. It can then serve many plans, or all the
    batches of a stream.
    """

    def __init__(self, type_definitions: DataFrame):
        self._entries = get_display_names(type_definitions)
        names = dict(self._entries.take(MAX_INLINE_NAMES + 1))
        is_small = (
            len(names) <= MAX_INLINE_NAMES and len(str(names)) <= MAX_INLINE_CHARACTERS
        )
        self._resolved_in_place = _resolve_inline(names) if is_small else None

    def resolve(self, objects: DataFrame) -> DataFrame:
        """Add `display_name` to every entry of `classifications`; null where there is none."""
        if self._resolved_in_place is None:
            return self._resolve_by_join(objects)
        return objects.withColumn("classifications", self._resolved_in_place)

    def _resolve_by_join(self, objects: DataFrame) -> DataFrame:
        """Resolve each distinct list once. A regrouped list is as long as the one it came from."""
        lists = objects.select("classifications").distinct()
        entries = lists.selectExpr(
            "*", "posexplode(classifications) AS (item_pos, entry)"
        )
        named = lookup_join(
            entries.select("*", "entry.type_name"), self._entries, ["type_name"]
        )
        entry = (
            col("entry").withField("display_name", col("display_name")).alias("entry")
        )
        in_order = sort_array(collect_list(struct("item_pos", entry)))["entry"]
        resolved = named.groupBy("classifications").agg(in_order.alias("resolved"))
        joined = lookup_join(objects, resolved, ["classifications"])
        return joined.withColumn("classifications", col("resolved")).drop("resolved")


def _resolve_inline(names: dict[str, str | None]) -> Column:
    """The resolved list as an expression that holds the dictionary, and so needs no shuffle."""

    def resolved(entry: Column) -> Column:
        return entry.withField(
            "display_name", constant_lookup(names, entry["type_name"])
        )

    return transform("classifications", resolved)
