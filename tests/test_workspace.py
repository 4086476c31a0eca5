"""Tests for session configuration and the location and lifecycle of materialized tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from graphdocs.session import get_session
from graphdocs.workspace import (
    drop_materialized,
    materialize,
    get_shared_folder,
    temporary_steps,
)


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_user_settings_override_defaults(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert get_session().conf.get("spark.sql.autoBroadcastJoinThreshold") == "1m"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_table_dir(materialize(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_steps_drops_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        inner_dir = get_table_dir(materialize(outer_df))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_only_materialized_tables_can_be_dropped(spark):
    df = materialize(spark.range(3))
    table_dir = get_table_dir(df)
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(str(table_dir)))
    drop_materialized(df)
    assert not table_dir.exists()
