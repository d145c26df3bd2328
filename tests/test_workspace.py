from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flagfall.graph.components import connected_components
from flagfall.session import CHECKPOINT_DIR_KEY, checkpoint_dir
from flagfall.sources.workspace import (
    drop_materialized,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir_and_scope_deletes_only_its_own_tables(
    spark,
):
    unscoped_path = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        with scratch_scope() as materialize_in_parent:
            inner_path = get_first_input_file(materialize(spark.range(1)))
            outer_path = get_first_input_file(materialize_in_parent(spark.range(1)))
            assert inner_path.exists()
        assert outer_path.exists() and not inner_path.exists()
    assert inner_path.is_relative_to(urlparse(checkpoint_dir(spark)).path)
    assert unscoped_path.exists() and not outer_path.exists()


def test_drop_materialized_rejects_table_outside_workspace(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(str(tmp_path / "own")))


def test_connected_components_retains_only_final_iteration_table(spark):
    existing_tables = shared_folder(spark).glob("flagfall-table-*")
    assert (
        connected_components(
            spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
        ).count()
        == 21
    )
    assert (
        len(shared_folder(spark).glob("flagfall-table-*")) == len(existing_tables) + 1
    )


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_local_session_uses_default_checkpoint_dir_without_modifying_session():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        urlparse(
            checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
        ).path
    ).is_dir()
