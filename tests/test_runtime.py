from types import SimpleNamespace

import pytest

from creaseline import runtime
from creaseline.operators.keyed import KeySet
from tests.support import physical_plan


def test_checkpoint_uses_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.new_scratch_path(spark, "anything").startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "rows")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_respects_size_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(500).join(
        runtime.broadcast_if_small(spark.range(100)), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    keys_dir = tmp_path / "keys"
    spark.range(2_000_000).selectExpr("repeat('k', 40) AS key").write.parquet(
        str(keys_dir)
    )
    assert sum(file.stat().st_size for file in keys_dir.iterdir()) < 100_000
    keys_df = spark.read.parquet(str(keys_dir))
    df = spark.range(9).selectExpr("string(id) AS key")
    assert "Broadcast" not in physical_plan(
        df.join(runtime.broadcast_if_small(keys_df), "key")
    )
    assert KeySet.of(keys_df, ["key"]).keys.count() == 1


def test_skew_join_applies_to_lookup_but_not_plain_aggregate(spark, splitting_hot_keys):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    for right_df, is_skew_join in [
        (counts_df, False),
        (runtime.lookup(counts_df), True),
    ]:
        joined_df = df.join(right_df, "key")
        assert joined_df.toArrow().num_rows == 30_000
        assert ("skew=true" in physical_plan(joined_df)) == is_skew_join
