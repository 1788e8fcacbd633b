"""In-memory reference model of the index that applies operations sequentially, plus random input generators."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from indexloom import Field, FieldType, IndexMapping
from tests.awkward import LONG_ID, hash_long_id

DOCUMENTS_SCHEMA = "doc_id string, version_ms bigint, source_json string"
SOURCE_SCHEMA = "pos bigint, lookup_id bigint, record_id string, stock string"
STOCK_MAPPING = IndexMapping(
    StructType().add("record_id", "string").add("stock", "string"),
    (Field("stock", FieldType.INTEGER, sort_default=True),),
    id_field="record_id",
)
IDS = [None, "", LONG_ID, hash_long_id(LONG_ID), *"abcdefgh", *["hot"] * 6]
STORED_DOCUMENTS = [
    (doc_id, 5, json.dumps({"stock": "0"}))
    for doc_id in ["a", "b", "hot", "untouched", hash_long_id(LONG_ID)]
]
EPOCH = datetime(1970, 1, 1)


def random_log(seed: int, length: int = 150) -> list[tuple]:
    """Generate a shuffled change log with duplicates, many version ties and some invalid rows."""
    rng = random.Random(seed)
    log = [
        (
            seq,
            EPOCH + timedelta(days=rng.randrange(4), milliseconds=rng.randrange(2000)),
            rng.choice(["index"] * 7 + ["delete", "delete", "update"]),
            rng.choice(IDS),
            rng.choice([None, *range(10)]),
            json.dumps({"stock": str(seq % 4), "seq": seq}),
        )
        for seq in rng.sample(range(-100, 1000), length)
    ]
    log += rng.sample(log, length // 5)
    rng.shuffle(log)
    return log


def random_calls(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate unordered sync calls and source rows whose record ids are shared across lookup ids."""
    rng = random.Random(seed)
    calls = [
        (
            call_id,
            EPOCH + timedelta(milliseconds=rng.randrange(10)),
            rng.choice(["index"] * 5 + ["delete", "batch_delete"]),
            rng.choice([None, 0, 0, 1, 2, 3, 99]),
            rng.choice(IDS),
            rng.sample(IDS, rng.randrange(3)),
        )
        for call_id in rng.sample(range(-100, 1000), 70)
    ]
    source = [
        (pos, rng.randrange(5), rng.choice(IDS), rng.choice([str(pos)] * 5 + ["bad"]))
        for pos in range(40)
    ]
    return calls + calls[:10], source


def get_valid_changes(log: list[tuple]) -> list[tuple]:
    return [
        (seq, arrived_at, op, record_id, version, payload)
        for seq, arrived_at, op, record_id, version, payload in sorted(set(log))
        if record_id is not None
        and (op == "delete" or (op == "index" and None not in (version, payload)))
    ]


def replay_changes(stored: list[tuple], *logs: list[tuple]) -> list[tuple]:
    """Replay the logs in order and return the final `(doc_id, version_ms, seq, source_json)` rows."""
    index = {
        doc_id: (version, None, source_json) for doc_id, version, source_json in stored
    }
    for log in logs:
        for seq, _, op, record_id, version, payload in get_valid_changes(log):
            _apply_change(index, op, record_id, (version, seq, payload))
    return sorted(((doc_id, *state) for doc_id, state in index.items()), key=repr)


def replay_calls(
    stored: list[tuple], calls: list[tuple], source: list[tuple]
) -> list[tuple]:
    """Replay the sync calls and return the final `(doc_id, version_ms, call_id, pos)` rows."""
    index = {doc_id: (version, None, None) for doc_id, version, _ in stored}
    unique_calls = {call[0]: call[1:] for call in calls}
    for call_id, (called_at, kind, lookup_id, record_id, record_ids) in sorted(
        unique_calls.items()
    ):
        for pos, source_lookup_id, source_id, stock in source:
            if (
                kind == "index"
                and source_lookup_id == lookup_id
                and source_id is not None
                and stock != "bad"
            ):
                _apply_change(
                    index,
                    "index",
                    source_id,
                    ((called_at - EPOCH) // timedelta(milliseconds=1), call_id, pos),
                )
        for deleted_id in {"delete": [record_id], "batch_delete": record_ids}.get(
            kind, []
        ):
            _apply_change(index, "delete", deleted_id, None)
    return sorted(((doc_id, *state) for doc_id, state in index.items()), key=repr)


def _apply_change(
    index: dict, op: str, record_id: str | None, state: tuple | None
) -> None:
    doc_id = hash_long_id(record_id)
    if op == "delete":
        index.pop(doc_id, None)
    elif doc_id not in index or state[0] > index[doc_id][0]:
        index[doc_id] = state
