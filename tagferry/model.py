"""Data model shared by all jobs: source types, addresses and plan ordering."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTypes:
    """Source catalog type names that identify what can be migrated."""

    database: str = "azure_synapse_dedicated_sql_db"
    schema: str = "azure_synapse_dedicated_sql_schema"
    table: str = "azure_synapse_dedicated_sql_table"
    column: str = "azure_synapse_dedicated_sql_column"
    endorsement: str = "MICROSOFT.POWERBI.ENDORSEMENT"

    @property
    def levels(self) -> dict[str, str]:
        """The level of each type that has a handler. Columns are processed with their table."""
        return {self.database: "catalog", self.schema: "schema", self.table: "table"}


DEFAULT_TYPES = SourceTypes()

# String constants: the only mode that modifies the target, the key of the tag that lists an object's
# classifications, the tag for endorsed columns, and the message for hits without a handler.
EXECUTE_MODE = "execute statements"
CLASSIFICATIONS_TAG = "classifications"
COLUMN_ENDORSEMENT = "Certified"
UNSUPPORTED_NOTICE = "Unsupported Entity Type found --> "

# An address identifies one target object. Name columns below its level are null.
LEVELS = ("catalog", "schema", "table", "column")
NAME_COLUMNS = ("catalog_name", "schema_name", "table_name", "column_name")
TABLE_NAME_COLUMNS = NAME_COLUMNS[:3]
ADDRESS_COLUMNS = ("level", *NAME_COLUMNS)

# An item is a single writable value: an object's tag, or its comment if `tag_key` is null.
ITEM_KEY = (*ADDRESS_COLUMNS, "tag_key")

# Composite keys for source objects and assets. Column objects use their table's guid.
OBJECT_KEY = ("guid", "level", "col_pos")
ASSET_KEY = ("hit_seq", "level", "col_pos")

# Ascending sort keys that define the order in which changes are applied and dumps are superseded.
PLAN_ORDER = ("phase", "hit_seq", "step", "col_pos", "sub_step", "item_pos")
FETCH_ORDER = ("fetched_at", "dump_seq")

# Optional object attributes besides the address. Jobs select the ones they need, so the rest are
# neither read nor shuffled.
DETAIL_COLUMNS = ("raw_description", "labels", "classifications", "data_type", "length")
