"""Generate a random catalog with edge cases in nearly every field and frequent name collisions.

All data, including the corrupt lines and adversarial strings, is synthetic test data.
"""

import json
import random
from itertools import product

from tests import builders as b

CATALOGS = ["sales", "sales", "Sales", "hr", "", "x${y}"]
SCHEMAS = ["dbo", "dbo", "stg", "stg_old", "a`b"]
TABLE_NAMES = ["t", "T", "orders", "it's", "é", "t\n"]
COLUMN_NAMES = [
    "id",
    "ID",
    "mail",
    "a b",
    "",
    "${c}",
    "É",
    "é",
    *(f"c{n}" for n in range(7)),
]
CLASSES = [
    "A",
    "A",
    "B",
    "C",
    "D",
    "EMPTY",
    "BLANK_OPTIONS",
    "RENAMED",
    "NEW",
    "a",
    "?",
    None,
]
ENDORSEMENTS = ["Certified", "Promoted", "", None]
LABELS = [
    "gold",
    "Gold",
    "GOLD!",
    "g old",
    "g\xa0 old",
    "",
    "?",
    "classifications",
    "o'k",
    "é\\",
]
LABELS += ["é", "Certified", "${v}", "😀", "￮", " cost-centre", None]
TEXTS = [
    None,
    None,
    "",
    " ",
    "plain",
    "<p></p>",
    "<p> </p>",
    '<b>it\'s</b> "so"',
    "a < b > c <",
]
TEXTS += [
    "<> <<i>i> &amp; <a\nb>x",
    "back\\slash\\' ${env:HOME}",
    "two\r\nlines 😀",
    "<<< no end",
]
DATA_TYPES = (
    ["varchar"] * 9 + ["int"] * 9 + ["VARCHAR", "decimal(9,2)", "int\n", "", None]
)
ENTITY_TYPES = [b.TABLE] * 8 + [b.DATABASE, b.SCHEMA] * 2 + [b.COLUMN, "sql_view", None]
HIT_TYPES = [*ENTITY_TYPES, "sql_table", "", b.TABLE.upper()]
CORRUPT_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "retry",
    '[{"id": "g1"}]',
    "{'id': 'g1'}",
]


class DirtyCatalogGenerator:
    def __init__(self, seed: int, n_guids: int = 120):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.types = {f"{n % 8}g{n}": self.pick(ENTITY_TYPES) for n in range(n_guids)}
        self.guids = list(self.types)

    def tables(self) -> dict[str, list[dict]]:
        n_guids = len(self.guids)
        objects = [
            names
            for depth in range(1, 5)
            for names in product(
                *[CATALOGS, SCHEMAS, TABLE_NAMES, COLUMN_NAMES][:depth]
            )
        ]
        objects = sorted(set(objects))
        dumps = [
            *map(self._dump, range(3 * n_guids)),
            *map(self._copied_table, range(-12, 0)),
        ]
        tables = {
            "type_definitions": self._type_exports(),
            "search_hits": [self._hit(seq * 3 - 50) for seq in range(2 * n_guids)],
            "entity_dumps": self._redelivered(dumps),
            "export_lines": self._redelivered(
                [self._line(seq) for seq in range(2 * n_guids)]
            ),
            "run_requests": [self._request(run_id) for run_id in range(n_guids // 2)],
            "target_objects": [
                b.make_address(*names, data_type=self.pick(["string", "int", None]))
                for names in [*self._some(objects, 0.8), ("sales", None, "t", "id")]
            ],
            "target_tags": [
                b.make_address(
                    *names, tag_key=key, tag_value=self.pick([None, None, "", "Alpha"])
                )
                for names in self._some(objects, 0.4)
                for key in self._some(
                    ["gold", "gOld", "classifications", "Certified", "own"], 0.4
                )
            ],
            "target_comments": [
                b.make_address(*names, comment=self.pick(["", "plain", "old"]))
                for names in self._some(objects, 0.4)
            ],
        }
        return tables | {
            "target_tag_log": self._redelivered(self._tag_log(tables["target_tags"])),
            "recrawl_dumps": self._redelivered(
                [self._recrawled(seq) for seq in range(n_guids)]
            ),
        }

    def _recrawled(self, seq: int) -> dict:
        """Generate a dump with some columns renamed."""
        dump = self._dump(seq)
        for column in self._some(
            filter(None, (dump["referredEntities"] or {}).values()), 0.3
        ):
            name = self.pick([*COLUMN_NAMES, "new", "newer", "n`w", f"n{seq}"])
            column["attributes"] = (column["attributes"] or {}) | {"name": name}
        return dump

    def _tag_log(self, tags: list[dict]) -> list[dict]:
        authors = [
            "migration",
            "migration",
            "migration",
            "person",
            "Migration",
            "",
            None,
        ]
        return [
            tag
            | {
                "write_id": n,
                "set_at": b.timestamp_at(self._minute()),
                "set_by": self.pick(authors),
            }
            for n, tag in enumerate(self.random.choices(tags, k=2 * len(tags)))
        ]

    def _type_exports(self) -> list[dict]:
        initial_definitions = [
            b.make_definition("A", "superseded"),
            b.make_definition("A", "Alpha", ["B", None, "B", "UNDEFINED"]),
            {"name": "B", "description": "Bob's \\ ${b}", "superTypes": ["C"]},
            b.make_definition("C", "Gamma (γ)", ["A", "C", "D"]),
            b.make_definition("D", "Delta"),
            b.make_definition("EMPTY", ""),
            b.make_definition("BLANK_OPTIONS", "once named"),
            b.make_definition("RENAMED", "Before", ["A"]),
            b.make_definition(b.ENDORSEMENT, "Endorsement"),
            b.make_definition(None, "nameless"),
            None,
        ]
        latest_definitions = [
            {"name": "BLANK_OPTIONS", "description": "unused", "options": {}},
            b.make_definition("RENAMED", "After", ["D"]),
            b.make_definition("NEW", "New"),
            b.make_definition("UNUSED", None),
        ]
        return [
            b.make_type_export(*latest_definitions, export_id=7),
            b.make_type_export(export_id=2),
            b.make_type_export(*initial_definitions, export_id=1),
        ]

    def _hit(self, seq: int) -> dict:
        guid = self._usually(self.pick(self.guids), None, "never fetched")
        type_name = self._usually(self.types.get(guid, b.TABLE), *HIT_TYPES, odds=0.3)
        return b.make_hit(seq, guid, type_name, self._path(), self._minute())

    def _dump(self, seq: int) -> dict:
        guid = self.pick(self.guids)
        column_indices = self._some(
            range(len(COLUMN_NAMES)), self.pick([0, 0.2, 0.9, 1])
        )
        referred = {f"c{n}": self._column(n) for n in reversed(column_indices)}
        references = [f"c{n}" for n in column_indices] + self._some(
            ["c0", "dangling", None], 0.1
        )
        type_name = self._usually(self.types[guid], *ENTITY_TYPES)
        names = {b.DATABASE: CATALOGS, b.SCHEMA: SCHEMAS}.get(type_name, TABLE_NAMES)
        entity = self._entity(
            guid,
            type_name,
            self.pick(names),
            database=self.pick(CATALOGS),
            references=references,
        )
        entities = self._usually([entity], None, [], [None, entity], [entity, entity])
        return b.make_dump(seq, None, self._usually(referred, None), self._minute()) | {
            "entities": entities,
            "crawl_root": self.pick(["a", "A", ""]),
        }

    def _copied_table(self, seq: int) -> dict:
        names = COLUMN_NAMES[self.pick([0, 1]) : self.pick([8, 9, 9, 11])]
        columns = [
            self._entity(name, b.COLUMN, name) | {"guid": name} for name in names
        ]
        return b.make_table_dump(seq, f"copy{seq}", columns)

    def _column(self, index: int) -> dict | None:
        details = {
            "data_type": self.pick(DATA_TYPES),
            "length": self.pick([None, -1, 0, 50]),
        }
        guid = self._usually(f"c{index}", "c1")
        type_name = self._usually(b.COLUMN, b.TABLE)
        return self._usually(
            self._entity(guid, type_name, COLUMN_NAMES[index], **details), None
        )

    def _entity(self, guid: str, type_name: str | None, name: str, **details) -> dict:
        classifications = [*map(b.classified, CLASSES), *map(b.endorsed, ENDORSEMENTS)]
        return self._with_holes(
            b.make_entity(
                guid,
                type_name,
                name,
                path=self._path(),
                description=self.pick(TEXTS),
                labels=self.random.choices(LABELS, k=self.pick([0, 0, 1, 3])),
                classes=self.random.choices(
                    classifications, k=self.pick([0, 0, 1, 2, 3])
                ),
                **details,
            )
        )

    def _line(self, line_id: int) -> dict:
        kind = self.pick(["hit", "entity"])
        row = self._hit(0) if kind == "hit" else self._dump(0)
        keys = ["id", "qualifiedName", "entityType", "entities", "referredEntities"]
        document = self._with_other_keys({key: row[key] for key in keys if key in row})
        body = json.dumps(
            document, ensure_ascii=line_id % 2, indent=self._usually(None, 1)
        )
        corrupt_bodies = [
            *CORRUPT_BODIES,
            body[:-1],
            body + body,
            body + " x",
            f"{body},{body}",
        ]
        body = self._usually(body, *corrupt_bodies, f" {body}\r\n", "{}", odds=0.25)
        return b.make_line(
            line_id, self._usually(kind, "log", "HIT"), body, self._minute()
        )

    def _request(self, run_id: int) -> dict:
        segments = (self._path() or "").split("/")
        root = "/".join(segments[: self.pick([3, 4, 5, 5, 6, 6, 6])])
        type_names = [
            b.DATABASE,
            b.SCHEMA,
            b.TABLE,
            b.TABLE,
            b.COLUMN,
            "sql_view",
            None,
        ]
        edge_case_roots = [root + "/", root[:-1], root.upper(), "mssql:", ""]
        return {
            "run_id": run_id,
            "root": self._usually(root, *edge_case_roots, odds=0.2),
            "supported_types": self._usually(
                self._some(type_names, 0.8), None, None, [], odds=0.4
            ),
            "supported_text": self.pick([None, "", b.TABLE, f"{b.SCHEMA},{b.TABLE}"]),
            "run_mode": self._usually(
                "execute statements", None, "execute statements ", odds=0.3
            ),
            "statements_done": self.pick([None, -1, 0, 1, 3, 25, 10**6]),
        }

    def _path(self) -> str | None:
        host = self._usually(b.HOST, f"{b.HOST}.test", odds=0.2)
        path = "/".join(
            [host, self.pick(CATALOGS), self.pick(SCHEMAS), self.pick(TABLE_NAMES)]
        )
        return self._usually(
            path, None, "", "a", "a/b", "//", path + "/", b.HOST, odds=0.15
        )

    def _minute(self) -> float:
        """Pick a minute offset around the spring DST transition, from a small set to force ties."""
        return self.pick([0, 780, 810, 840, 870, 900]) + self.pick([0, 0, 1 / 60e6])

    def _with_holes(self, value):
        """Randomly replace a small fraction of nested values with null."""
        if isinstance(value, dict):
            return dict(zip(value, self._with_holes(list(value.values())), strict=True))
        if isinstance(value, list):
            return [
                self._usually(self._with_holes(item), None, odds=0.02) for item in value
            ]
        return value

    def _with_other_keys(self, value):
        """Simulate schema drift by randomly dropping keys and adding unknown ones in nested JSON."""
        if isinstance(value, list):
            return [self._with_other_keys(item) for item in value]
        if not isinstance(value, dict):
            return value
        mutated = {
            key: self._with_other_keys(value[key]) for key in self._some(value, 0.97)
        }
        if value.keys() & {"id", "name", "typeName"}:
            mutated |= dict(
                self._some([("ID", 1), ("Name", None), ("extra", {"a": []})], 0.1)
            )
        return mutated

    def _redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._some(rows, 0.1)
        return self.random.sample(rows, len(rows))

    def _usually(self, default, *edge_cases, odds: float = 0.05):
        return self.pick(edge_cases) if self.random.random() < odds else default

    def _some(self, items, fraction: float) -> list:
        return [item for item in items if self.random.random() < fraction]
