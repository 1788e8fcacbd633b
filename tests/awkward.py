"""Small tables of edge cases: nulls, ties, duplicates, hot keys, cycles and malformed JSON.

All content, including the corrupt documents, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_ID = "é" * 257
RECORD_IDS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "é" * 256,
    LONG_ID,
    *[f"r{number}" for number in range(25)],
    *["hot"] * 16,
]
WORDS = "ka'ro KA’RO 3.14 a..b x_1 Tea tea cafe\N{COMBINING ACUTE ACCENT} 中 文 行 𠀀 缺 📦 -".split()
READINGS = [
    ("中", "zhong", None),
    ("文", "wen", []),
    ("行", "xing", ["hang", None]),
    ("𠀀", "wen", None),
    ("航", "hang", None),
]
TYPED_TEXTS = {
    "listed": (
        ["2024-03-10 02:30:00", "2024-02-29", "-1", "20231108", None],
        ["2023-02-29", "2024-01-05\n", ""],
    ),
    "active": (["true", "true", "false", None], ["TRUE", ""]),
    "stock": (["+007", "-2147483648", "0", None], ["2147483648", " 1", "1.0"]),
    "rating": (["4.5", "45e-1", "1e-60", None], ["1e39", ".5", "NaN"]),
    "price": (["9.50", "1E3", "-0.25", None], ["1e400", "5.", "1d"]),
}
BROKEN_DOCUMENTS = [
    "",
    "null",
    "[1,2]",
    '{"title":"cut',
    '{"title":"tea"} and more',
    "{'title':'tea'}",
    '{"title":"tea"}}',
]
SCHEMA_MISMATCHES = [
    {"sort_no": "n/a"},
    {"sort_no": 2**31},
    {"tags": "tea"},
    {"shop": [1]},
    {"variants": {"color": "red"}},
    {"tags": '["a"]'},
]
EXTRA_FIELD_VALUES = [
    7,
    2.5,
    "7",
    True,
    None,
    {"a": 1},
    [],
    [None, [2]],
    [[], "s"],
    [{}],
]
START = datetime(2024, 3, 7, 23)


def write_edge_case_tables(output_dir: Path, schemas_from: Path, seed: int = 0) -> None:
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        schema = pq.read_schema(schemas_from / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def hash_long_id(record_id: str | None) -> str | None:
    return (
        md5(record_id.encode()).hexdigest()
        if record_id and len(record_id.encode()) > 512
        else record_id
    )


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        stored_ids = self.sample(
            sorted({hash_long_id(value) for value in RECORD_IDS if value is not None}),
            22,
        ) + ["orphan"]
        return {
            "source_records": [
                self.listing() | {"pos": pos, "lookup_id": self.lookup_id()}
                for pos in self.sample(range(-600, 4000), 300)
            ],
            "index_docs": [
                {
                    "doc_id": doc_id,
                    "version_ms": self.version(),
                    "source_json": self.document(),
                }
                for doc_id in stored_ids + [f"other{number}" for number in range(150)]
            ],
            "change_log": self.with_repeats(
                [self.change(seq) for seq in self.sample(range(-50, 5000), 500)]
            ),
            "sync_calls": self.with_repeats(
                [self.call(call_id) for call_id in self.sample(range(-50, 5000), 200)]
            ),
            "search_responses": [
                self.response(response_id) for response_id in range(120)
            ],
            "record_types": [
                {
                    "type_id": type_id,
                    "type_name": "t",
                    "parent_id": self.maybe(self.randrange(27)),
                    "index_name": self.maybe(f"i{type_id}"),
                }
                for type_id in range(25)
            ],
            "field_specs": [self.field_spec(field_id) for field_id in range(110)],
            "char_readings": [
                {"ch": ch, "latin": latin, "other_readings": other_readings}
                for ch, latin, other_readings in READINGS
            ],
            "saved_searches": [
                {
                    "search_id": search_id,
                    "search_type": search_type,
                    "query_text": self.query(),
                }
                for search_id, search_type in enumerate(
                    ["text", "phrase", "pinyin", "prefix", "brand"] * 15
                )
            ],
            "nation": [{"n_nationkey": 1, "n_name": "N"}],
            "customer": [
                {
                    "c_custkey": key,
                    "c_name": self.text(),
                    "c_nationkey": self.maybe(key % 2),
                }
                for key in range(6)
            ],
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": self.maybe(self.randrange(8)),
                    "o_orderdate": self.maybe(self.old_moment()),
                }
                for key in range(-2, 30)
            ],
            "lineitem": self.with_repeats(
                [
                    {
                        "l_orderkey": self.randrange(40),
                        "l_linenumber": self.maybe(self.randrange(3)),
                        "l_partkey": self.maybe(self.randrange(12)),
                    }
                    for _ in range(100)
                ]
            ),
            "checked_readings": [
                {
                    "check_id": check_id,
                    "pos": self.maybe(self.randrange(-600, 4000)),
                    "char_no": self.maybe(self.randrange(-1, 4)),
                    "reading": self.choice([None, "", "hang", "HANG", "xing", "other"]),
                }
                for check_id in range(20_000)
            ],
        }

    def maybe(self, value):
        return None if self.random() < 0.2 else value

    def some(self, make_item, max_items: int = 4) -> list | None:
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.randrange(max_items + 1))]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)

    def text(self, max_words: int = 4) -> str | None:
        separators = [" ", " ", "", ".", '\n"\\']
        n_words = self.randrange(max_words + 1)
        return self.maybe(
            "".join(
                self.choice(WORDS) + self.choice(separators) for _ in range(n_words)
            )
        )

    def query(self) -> str | None:
        sample_queries = ["zhong wen", "HANG", "航", "we", "tea tea", ""]
        return self.choice(
            [self.text(2), self.choice(WORDS), self.choice(sample_queries)]
        )

    def lookup_id(self) -> int | None:
        return self.choice([None, 1, 1, 1, *[self.randrange(120)] * 5])

    def moment(self) -> datetime:
        hours = self.choice([0, 1, 51, 220])
        microseconds = self.choice([0, 999, 1_000_000, 1_000_001, 2_500_000])
        return START + timedelta(hours=hours, microseconds=microseconds)

    def old_moment(self) -> datetime:
        return self.choice([datetime(1969, 12, 31, 23, 59, 59, 999_500), self.moment()])

    def version(self) -> int:
        return (self.moment() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)

    def listing(self) -> dict:
        address = {"city": self.text(2), "zip": self.maybe(self.choice(["007", "7"]))}
        return {
            **{name: self.text() for name in ("item_name", "title", "note")},
            **{
                name: self.choice(invalid if self.random() < 0.06 else valid)
                for name, (valid, invalid) in TYPED_TEXTS.items()
            },
            "record_id": self.choice(RECORD_IDS),
            "summary": self.text(40),
            "brand": self.maybe(self.choice([*WORDS, ""])),
            "category": self.choice([None, "", "hot", "hot", "Hot", "𠀀", "ｚ"]),
            "sort_no": self.maybe(self.choice([-1, 9, 10])),
            "shop": self.maybe(
                {"shop_name": self.text(), "address": self.maybe(address)}
            ),
            "tags": self.some(lambda: self.choice(["", "a", "A", "a b"])),
            "variants": self.some(
                lambda: {
                    "color": self.maybe(self.choice(["red", "Red"])),
                    "qty": self.maybe(self.choice([9, 10])),
                }
            ),
            "updated_at": self.maybe(self.old_moment()),
        }

    def document(self) -> str:
        if self.random() < 0.08:
            return self.choice(BROKEN_DOCUMENTS)
        fields = self.listing() | {"updated_at": self.maybe(self.version())}
        fields |= {
            self.choice(["x", "X", "Title", ""]): self.choice(EXTRA_FIELD_VALUES)
        }
        fields |= self.choice(SCHEMA_MISMATCHES) if self.random() < 0.08 else {}
        return json.dumps(
            fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )

    def change(self, seq: int) -> dict:
        op = self.choice(["index"] * 8 + ["delete", "delete", "INDEX", None])
        write_fields = {
            "version_ms": self.maybe(self.version()),
            "payload": self.maybe(self.document()),
        }
        arrived_at = self.moment()
        record_id = self.choice([*RECORD_IDS, hash_long_id(LONG_ID)])
        return {
            "seq": seq,
            "arrived_at": arrived_at,
            "op": op,
            "record_id": record_id,
            **write_fields,
        }

    def call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "called_at": self.moment(),
            "call_type": self.choice(
                ["index"] * 5 + ["delete", "batch_delete", "other"]
            ),
            "lookup_id": self.lookup_id(),
            "record_id": self.choice(RECORD_IDS),
            "record_ids": self.some(lambda: self.choice(RECORD_IDS)),
        }

    def response(self, response_id: int) -> dict:
        field_names = ["title", "item_name", "Title", "tags", "unknown"]

        def make_hit() -> dict:
            highlight = [
                (name, self.some(self.text, 3))
                for name in self.sample(field_names, self.randrange(3))
            ]
            metadata = {
                "doc_id": hash_long_id(self.choice(RECORD_IDS)),
                "version_ms": self.maybe(self.version()),
            }
            return metadata | {
                "source_json": self.document(),
                "highlight": self.maybe(highlight),
            }

        highlight_fields = self.some(lambda: self.choice(field_names))
        return {
            "response_id": response_id,
            "searched_at": self.moment(),
            "highlight_fields": highlight_fields,
            "hits": self.some(make_hit),
        }

    def field_spec(self, field_id: int) -> dict:
        return {
            "field_id": field_id,
            "type_id": self.randrange(27),
            "field_name": self.choice("abcdefg"),
            "declared_as": self.choice(["List", "Set", "ArrayList"]),
            "ref_type_id": self.maybe(self.randrange(27)),
            "field_type": self.choice(
                [None, "KEYWORD", "TEXT", "TEXT", "DATE", "INTEGER", "LIST", "OBJECT"]
            ),
            "analyzer": self.choice(
                [None, "DEFAULT", "STANDARD", "RAW_LOWER", "PINYIN", "PINYIN_RAW"]
            ),
            "copy_to": self.choice([None, "", "all"]),
            "sort_default": False,
            "is_id": self.random() < 0.1,
        }
