"""Tests for query plan scalability and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from batchguard import runtime
from batchguard.plans import damage, features, loading, peculiarity, profiles


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query, mode="simple"):
        query(spark, small_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    "query",
    [
        loading.assign_batches_by_time,
        loading.first_batches,
        profiles.profile_products,
        damage.choose_cells,
        features.out_of_range_features,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(plan_of, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


def test_corruption_uses_no_python_udfs(plan_of):
    assert not re.search("Python|InArrow|InPandas", plan_of(damage.corruption_audit))


def test_scans_prune_unused_columns(plan_of):
    schemas = set(
        re.findall("ReadSchema: struct<(.*)>", plan_of(loading.batch_span, "formatted"))
    )
    assert schemas <= {"row_id:bigint", "row_id:bigint,invoice_date:timestamp_ntz"}


def test_deduplication_and_top_n_apply_partial_limits_before_shuffle(plan_of):
    plan = plan_of(peculiarity.most_peculiar_values)
    assert sorted(re.findall(r"row_number\(\), (\d+), Partial", plan)) == ["1", "50"]


def test_materialize_checkpoints_to_shared_directory(spark):
    checkpoint_dir = Path(urlparse(runtime.shared_folder(spark)).path)
    before = set(checkpoint_dir.iterdir())
    assert runtime.materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.iterdir()) > before
    assert checkpoint_dir.is_relative_to(
        spark.conf.get(runtime.CHECKPOINT_SETTING, "/")
    )


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
