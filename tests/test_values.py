from datetime import datetime
from hashlib import md5

import pytest

from indexloom.functions.epoch import (
    HOUR_MS,
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    epoch_millis,
    floor_div,
    interval_start,
)
from indexloom.functions.ids import doc_id
from indexloom.functions.values import (
    date_form,
    parse_boolean,
    parse_date,
    parse_double,
    parse_float,
    parse_integer,
)
from tests.helpers import evaluate

VALID_VALUES = {
    parse_boolean: {"true": True, "false": False},
    parse_integer: {"+0000000000000000000015": 15, "-2147483648": -(2**31), "-0": 0},
    parse_float: {"45e-1": 4.5, "+3.25": 3.25, "1e-99": 0.0},
    parse_double: {"1e39": 1e39, "007": 7.0, "1.2E+3": 1200.0},
    parse_date: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
        "20231108": datetime(1970, 1, 1, 5, 37, 11, 108_000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    },
}
INVALID_VALUES = {
    parse_boolean: ["TRUE", " true", "1", "t"],
    parse_integer: ["2147483648", "1.0", "１２", "1\n", " 1", "1e2"],
    parse_float: ["1e39", "-1e39", "NaN", "4.5f", ".5", "5.", "0x1p3"],
    parse_double: ["1e400", "Infinity", "1,5", "1e"],
    parse_date: [
        "2024-1-5",
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 24:00:00",
        "2024-01-05T06:07:08",
        "1" * 14,
        "+5",
        "5\n",
    ],
}


@pytest.mark.parametrize("parse", VALID_VALUES, ids=lambda parse: parse.__name__)
def test_parsers_accept_only_exact_formats(spark, parse):
    assert evaluate(spark, parse, VALID_VALUES[parse]) == list(
        VALID_VALUES[parse].values()
    )
    assert set(evaluate(spark, parse, [*INVALID_VALUES[parse], "", None])) == {None}


def test_classifies_date_formats(spark):
    cases = {
        "2024-01-05 06:07:08": "datetime",
        "2024-01-05": "date",
        "0": "epoch_millis",
        "": "bad",
        None: "missing",
    }
    assert evaluate(spark, date_form, cases) == list(cases.values())


def test_doc_id_hash_threshold_counts_bytes_not_characters(spark):
    short_ids = ["", "x" * 512, "é" * 256, None]
    long_ids = ["x" * 513, "é" * 257]
    assert evaluate(spark, doc_id, short_ids + long_ids) == short_ids + [
        md5(s.encode()).hexdigest() for s in long_ids
    ]


def test_floor_div_and_epoch_functions_round_down_including_negative_values(spark):
    numbers = [-501, -500, -1, 0, 499, 2**63 - 1, -(2**63)]
    quotients = evaluate(
        spark, lambda col: floor_div(col.cast("long"), 500), map(str, numbers)
    )
    assert quotients == [number // 500 for number in numbers]
    timestamps = ["1969-12-31 23:59:59.9995", "2024-03-10 02:30:00.0019"]
    assert evaluate(
        spark, lambda col: epoch_millis(col.cast("timestamp_ntz")), timestamps
    ) == [-1, 1_710_037_800_001]
    hour_starts = evaluate(
        spark,
        lambda col: interval_start(col.cast("timestamp_ntz"), HOUR_MS),
        timestamps,
    )
    assert hour_starts == [datetime(1969, 12, 31, 23), datetime(2024, 3, 10, 2)]


def test_epoch_millis_supports_years_1_through_9999(spark):
    timestamps = ["0001-01-01 00:00:00.000999", "9999-12-31 23:59:59.999999"]
    millis = evaluate(
        spark, lambda col: epoch_millis(col.cast("timestamp_ntz")), timestamps
    )
    assert millis == [MIN_EPOCH_MS, MAX_EPOCH_MS]
