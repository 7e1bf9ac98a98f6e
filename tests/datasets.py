"""Small billing tables randomly sampled from a few edge-case values, so collisions are common.

All values are synthetic, and the raw notes are deliberately corrupted.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.times import to_millis
from rowtide.jobs.billing import EDGES, RUN_TIME, SCHEMAS, TABLES, build_definitions

MICROSECOND_OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 1)]

# Timestamps at, just before and just after the boundaries that the jobs use.
DAYS = [RUN_TIME - timedelta(days=days_ago) for days_ago in (20, 11, 9, 8, 7, 5, 2, 1)]
TIMES = [
    day + offset
    for day in (*DAYS, RUN_TIME, RUN_TIME + timedelta(days=1))
    for offset in MICROSECOND_OFFSETS
]
SAVE_TIMES = [day + timedelta(seconds=s) for day in DAYS for s in (0, 1, 3600)]

TEXTS = [
    "",
    " ",
    "NULL",
    "paid",
    "paid",
    "Paid ",
    "open",
    "void",
    'a "b", c\\',
    "x\r\ny\n",
    "é€😀",
]
TEXTS += ["long " * 20 + suffix for suffix in "ab"]
AMOUNTS = [Decimal(text) for text in ("0.00", "-0.01", "12.50", "9999999999.99")]
RAW_DATES = ["2024-02-29", " 0001-01-01 ", "1582-10-10", "9999-12-31"] * 6
RAW_DATES += ["", "2023-02-29", "0000-01-01", "2024-1-1", "2024", "2024-01-01T00"]
RAW_DATES += ["2024-01-01\n", "\t2024-01-01", "２０２４-01-01"]
RAW_AMOUNTS = ["0", "-0.5", " 12.34 ", "999999999999.99", "007"] * 6
RAW_AMOUNTS += [
    "",
    "1.234",
    "1.",
    ".5",
    "+1",
    "1e3",
    "1,000",
    "1000000000000",
    "NaN",
    "1\n",
    "٣",
]
RAW_TEXT_FRAGMENTS = [b"a", b" ", b"word " * 5, "é€😀".encode()]
RAW_TEXT_FRAGMENTS += [b"\xef\xbf\xbd", b"\xff", b"\x81", b"\xe2\x82"]

_LINE_ITEM_SCHEMA = (
    "l_orderkey bigint, l_linenumber int, l_quantity double, l_returnflag string,"
    " l_shipdate timestamp_ntz"
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "array<string>": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class Variant:
    """Configuration for one generated dataset. The name is also the random seed."""

    name: str
    cap: int | None = 6
    first_key: int = -5
    cursor_shift: int = 0
    missing_cursors: float = 0.0
    empty: Sequence[str] = ()


VARIANTS = (
    Variant("crowded"),
    Variant("huge_keys", cap=0, first_key=2**60, missing_cursors=0.3),
    Variant("cursors_ahead", cursor_shift=5000, empty=("person_name", "dw_person")),
    Variant("never_run", empty=("keylog", "auditlog")),
    Variant("all_empty", empty=(*SCHEMAS, "lineitem")),
)


def write_dataset(output_dir: Path, variant: Variant) -> Path:
    """Write every table of a variant to ``output_dir`` as Parquet."""
    for name, rows in _DataGenerator(variant).tables().items():
        columns = [
            column.split()
            for column in SCHEMAS.get(name, _LINE_ITEM_SCHEMA).split(", ")
        ]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        records = (
            []
            if name in variant.empty
            else [dict(zip(schema.names, row)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


class _DataGenerator:
    def __init__(self, variant: Variant) -> None:
        self.variant = variant
        self.random = random.Random(variant.name)
        self.keys = [variant.first_key + k for k in (*range(40), *range(1000, 1010))]

    def any(self, values: Sequence) -> object:
        return None if self.random.random() < 0.12 else self.random.choice(values)

    def keyed(self, *domains: Sequence) -> list[tuple]:
        keys = self.random.sample(self.keys, 40)
        return [(key, *map(self.any, domains)) for key in keys]

    def tables(self) -> dict[str, list[tuple]]:
        keys = self.keys
        birth_dates = [date(1900, 1, 1), date(2000, 2, 29)]
        persons = self.keyed(
            TEXTS, keys, TEXTS, TEXTS, birth_dates, AMOUNTS, TEXTS, TIMES, TIMES
        )
        return {
            "person": persons,
            "person_name": self.keyed(keys, TEXTS, TEXTS, TEXTS, TIMES),
            "invoice": self.keyed(keys, keys, TEXTS, AMOUNTS, TEXTS, TIMES, range(30)),
            "payment": self.keyed(keys, TEXTS, TEXTS, AMOUNTS, TIMES, TIMES),
            "person_raw": [self.raw_line(line_number) for line_number in range(120)],
            "dw_person": self.warehouse(persons),
            "invoice_feed": self.feed(),
            "keylog": self.history(),
            "auditlog": [self.audit_row(audit_id) for audit_id in range(200)],
            "table_defs": self.definitions(),
            "table_links": self.links(),
            "lineitem": [self.line_item() for _ in range(300)],
        }

    def raw_line(self, line_number: int) -> tuple:
        notes = b"".join(
            self.random.choices(
                RAW_TEXT_FRAGMENTS, k=self.random.choice([0, 1, 2, 6, 20])
            )
        )
        batch_id = self.random.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        return (
            line_number,
            batch_id,
            *map(self.any, (self.keys, RAW_DATES, RAW_AMOUNTS, [notes])),
        )

    def warehouse(self, persons: list[tuple]) -> list[tuple]:
        persons_by_key = {person[0]: person for person in persons}
        rows = []
        for key in self.random.sample(self.keys, 42):
            other_person = self.random.choice(persons)
            value_pairs = zip(persons_by_key.get(key, other_person), other_person)
            row_image = [
                stale if self.random.random() < 0.1 else value
                for value, stale in value_pairs
            ]
            (
                _,
                account,
                sponsor,
                status,
                email,
                birth_date,
                credit,
                notes,
                created,
                modified,
            ) = row_image
            shared_values = (
                email,
                status,
                account,
                sponsor,
                credit,
                birth_date,
                notes,
                modified,
                created,
            )
            rows.append((key, self.any(TEXTS), *shared_values))
        return rows

    def feed(self) -> list[tuple]:
        row_images = {}
        for _ in range(150):
            key = self.random.choice(self.keys[::3])
            landed_at = self.random.choice(TIMES[::2])
            version = self.any(range(8))
            payload = map(
                self.any,
                (self.keys, self.keys[:3], TEXTS[:3], AMOUNTS, [""], TIMES[:1]),
            )
            row_images[key, version, landed_at] = (key, *payload, version, landed_at)
        return self.random.choices(list(row_images.values()), k=200)

    def history(self) -> list[tuple]:
        definitions = build_definitions(*TABLES)
        cursors = [
            (t.name, name) for t in TABLES for name in definitions.cursor_names(t.name)
        ]
        cursors += [
            ("site.a", "id"),
            ("site.a", "site.b_id"),
            ("site.b", "id"),
            ("site.b ", "id"),
        ]
        rows = [
            ("site.a", "changed_at", value, DAYS[0])
            for value in (-(2**63), -1, 2**63 - 1)
        ]
        for table, name in cursors:
            if name.startswith("date_modified"):
                values = list(
                    map(to_millis, DAYS[5:] if name.endswith("next") else DAYS[:5])
                )
            elif name.startswith("row_version"):
                values = [v + self.variant.cursor_shift for v in range(15, 30)]
            else:
                values = [key + self.variant.cursor_shift for key in self.keys[20:38]]
            if self.random.random() >= self.variant.missing_cursors:
                save_times = self.random.choices(SAVE_TIMES, k=25)
                rows += [
                    (table, name, self.random.choice(values), saved_at)
                    for saved_at in save_times
                ]
        return rows + rows[::5]

    def audit_row(self, audit_id: int) -> tuple:
        table, key, created_at = map(
            self.random.choice, (TABLES, self.keys, SAVE_TIMES[4:12])
        )
        return (audit_id, table.name, table.key, key, created_at)

    def definitions(self) -> list[tuple]:
        update_types = {"date_modified": "time", "row_version": "version", None: None}
        rows = [
            (
                t.name,
                t.key,
                t.update_column,
                update_types[t.update_column],
                self.variant.cap,
                None,
                None,
            )
            for t in TABLES
        ]
        query_pairs = [
            (query, key_query)
            for query in (None, "", "q")
            for key_query in (None, "", "k")
        ]
        for letter, queries in zip("abcdefghij", [*query_pairs, ("q", "k")]):
            rows.append((f"site.{letter}", "id", "changed_at", "time", None, *queries))
        return rows

    def links(self) -> list[tuple]:
        pairs = [(edge.parent, edge.child) for edge in EDGES]
        pairs += [
            (f"site.{a}", f"site.{b}")
            for a, b in ("ab", "ab", "ac", "bz", "cz", "ia", "dd")
        ]
        return [(*pair, None, self.any([["id"]])) for pair in pairs]

    def line_item(self) -> tuple:
        ship_dates = [
            datetime(year, 1, 1) + offset
            for year in (2000, 2001)
            for offset in MICROSECOND_OFFSETS
        ]
        payload = map(self.any, ([1], [1.5, float("nan")], ["A", "a"], ship_dates))
        return (self.random.choice(self.keys[::5]), *payload)
