"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from martflow.session import cluster_settings, fresh_dir, shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark) + "/x-")


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 32000
