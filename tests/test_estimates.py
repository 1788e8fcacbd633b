"""Check that the approximate jobs match exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array, col, lit, when

from indexloom.operators.sketches import (
    estimate_cardinalities,
    estimate_frequent_values,
)
from indexloom.queries import profiles, profiles_sql
from tests.comparing import connect
from tests.helpers import collect_sorted

pytestmark = pytest.mark.usefixtures("either_plan")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query):
    return {key: values for key, *values in connect(data_dir).sql(query).fetchall()}


def test_cardinalities(spark, data_dir):
    estimates = {
        name: values
        for name, *values in collect_sorted(
            profiles.approx_field_cardinality(spark, data_dir)
        )
    }
    exact = query_exact_values(data_dir, profiles_sql.EXACT_CARDINALITIES)
    assert estimates == {
        name: [n_values, pytest.approx(n_distinct, rel=0.05, abs=2)]
        for name, (n_values, n_distinct) in exact.items()
    }


def test_hot_documents(spark, data_dir):
    exact = {
        doc_id: count
        for doc_id, (count,) in query_exact_values(
            data_dir, profiles_sql.EXACT_CHANGES_PER_DOCUMENT
        ).items()
    }
    total = sum(exact.values())
    estimates = collect_sorted(profiles.approx_hot_documents(spark, data_dir))
    assert {row[0] for row in estimates} >= {
        doc_id for doc_id, count in exact.items() if count >= 0.005 * total
    }
    for doc_id, n_changes, n_total in estimates:
        assert (
            n_total == total
            and exact[doc_id] >= 0.004 * total
            and abs(n_changes - exact[doc_id]) <= 0.001 * total
        )


def test_lag_percentiles(spark, data_dir):
    exact = query_exact_values(data_dir, profiles_sql.EXACT_DAILY_LAGS)
    estimates = collect_sorted(profiles.approx_change_lag(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == [
        (day, pct) for day in sorted(exact) for pct in (50, 90, 99)
    ]
    for day, pct, n_changes, lag in estimates:
        (lags,), tolerance = exact[day], 0.005 * n_changes + 1
        assert n_changes == len(lags) and lag in lags
        assert (
            bisect_left(lags, lag) + 1 - tolerance
            <= n_changes * pct / 100
            <= bisect_right(lags, lag) + tolerance
        )


def test_touched_documents(spark, data_dir):
    estimates = {
        day: values
        for day, *values in collect_sorted(
            profiles.approx_touched_documents(spark, data_dir)
        )
    }
    exact = query_exact_values(data_dir, profiles_sql.EXACT_DAILY_DISTINCT_COUNTS)
    assert estimates == {
        day: pytest.approx(values, rel=0.05, abs=2) for day, values in exact.items()
    }


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 1000 < 5, "hot")
        .when(row_id % 1000 < 9, "warm")
        .otherwise(row_id.cast("string"))
    )
    values = spark.range(1_000_000).select(value.alias("value"))
    frequent = collect_sorted(
        estimate_frequent_values(values, "value", profiles.HOT_DOCUMENT_THRESHOLD)
    )
    assert frequent == [("hot", pytest.approx(5000, abs=1000), 1_000_000)]
    fields = {"full": array("value"), "void": array(lit(None).cast("string"))}
    cardinalities = collect_sorted(estimate_cardinalities(values, fields))
    assert cardinalities == [
        ("full", 1_000_000, pytest.approx(991_002, rel=0.05)),
        ("void", 0, 0),
    ]
