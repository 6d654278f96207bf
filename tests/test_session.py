from types import SimpleNamespace

import pytest

from claimgraph.scratch import (
    CHECKPOINT_DIR_KEY,
    run_with_cleanup,
    materialize,
    get_shared_folder,
    create_snapshot,
)
from claimgraph.session import (
    get_broadcast_threshold,
    run_concurrently,
    settings_applied,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings_applied(spark, settings), settings_applied(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(unconfigured_spark)


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("512b", 512), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, setting, size):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_run_with_cleanup_deletes_intermediate_snapshots_and_preserves_session_config(
    spark,
):
    snapshots = []

    def job():
        snapshots.extend(
            run_concurrently(
                spark,
                lambda: create_snapshot(spark.range(2)),
                lambda: create_snapshot(spark.range(3)),
            )
        )
        return snapshots[0].rows.union(snapshots[1].rows)

    original_settings = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    assert run_with_cleanup(spark, job).rows.count() == 5
    assert not any(snapshot.folder.exists() for snapshot in snapshots)
    assert (
        spark.conf.getAll,
        spark.sparkContext.getCheckpointDir(),
    ) == original_settings
