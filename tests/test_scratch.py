from pathlib import Path

import pytest

from indexloom.concurrency import run_concurrently
from indexloom.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.helpers import get_table_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_table_folder(materialize(spark.range(3))).is_relative_to(
        Path(get_checkpoint_dir(spark).removeprefix("file:"))
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        with pytest.raises(ZeroDivisionError), scratch_scope():
            (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
            raise ZeroDivisionError
        assert (outer_df.count(), get_table_folder(inner_df).exists()) == (2, False)
    assert (unscoped_df.count(), get_table_folder(outer_df).exists()) == (1, False)
