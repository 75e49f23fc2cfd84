"""Test catalog with one database, schema and table that together cover every statement type."""

from tests import builders as b

ROOT = f"{b.HOST}/sales"

_DEFINITIONS = b.make_type_export(
    b.make_definition("PII.EMAIL", "Old Email"),
    {"name": "PII.LICENSE", "description": "Pilot's License"},
    {"name": "FIN.IBAN", "description": "Bank Account (IBAN)"},
    b.make_definition("PII.EMAIL", "Email Address"),
)
_DATABASE = b.make_entity(
    "db1",
    b.DATABASE,
    "sales",
    description="<p>Sales <b>data</b></p>",
    labels=["gold", "emea"],
    classes=[b.endorsed("Certified"), b.classified("FIN.IBAN")],
)
_SCHEMA = b.make_entity(
    "sc1",
    b.SCHEMA,
    "crm",
    database="sales",
    labels=["core"],
    classes=[b.endorsed("Promoted")],
)
_TABLE = b.make_entity(
    "tb1",
    b.TABLE,
    "customer",
    path=f"{ROOT}/crm/customer",
    description="<div>One row per customer &amp; site</div>",
    labels=["pii"],
    classes=[
        b.classified("PII.LICENSE"),
        b.endorsed("Promoted"),
        b.classified("PII.EMAIL"),
    ],
    references=["c1", "c2", "c3", "c4", "c5"],
)
_REFERRED = {
    "c3": b.make_entity(
        "c3", b.COLUMN, "tier", data_type="int", classes=[b.endorsed("Certified")]
    ),
    "c1": b.make_entity(
        "c1", b.COLUMN, "id", data_type="int", description="<p></p>", labels=["lost"]
    ),
    "c2": b.make_entity(
        "c2",
        b.COLUMN,
        "email",
        data_type="varchar",
        length=200,
        description="<i>Contact</i> address",
        classes=[b.classified("PII.EMAIL"), b.endorsed("Promoted")],
    ),
    "c4": b.make_entity("c4", "sql_index", "wrong_type"),
    "c5": b.make_entity("other", b.COLUMN, "wrong_guid"),
}

SMALL_CATALOG = {
    "type_definitions": [_DEFINITIONS],
    "search_hits": [
        b.make_hit(0, "db1", b.DATABASE, ROOT),
        b.make_hit(1, "sc1", b.SCHEMA, f"{ROOT}/crm"),
        b.make_hit(2, "vw1", "sql_view", f"{ROOT}/crm/v"),
        b.make_hit(3, "tb1", b.TABLE, f"{ROOT}/crm/customer"),
        b.make_hit(4, "fp1", "file_path", f"{ROOT}/files"),
        b.make_hit(5, "never fetched", b.TABLE, f"{ROOT}_old/crm/customer"),
    ],
    "entity_dumps": [
        b.make_dump(0, _DATABASE),
        b.make_dump(1, _SCHEMA),
        b.make_dump(2, _TABLE, _REFERRED),
    ],
    "target_tags": [
        b.make_address("sales", tag_key="owner", tag_value="set by hand"),
        b.make_address("sales", tag_key="classifications", tag_value="stale"),
    ],
    "target_comments": [
        b.make_address("sales", "crm", comment="to be erased"),
        b.make_address("sales", "crm", "customer", "id", comment="to be kept"),
    ],
}
