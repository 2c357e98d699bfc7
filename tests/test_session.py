"""Session helpers: the shared folder comes from the session's settings, every run
gets its own folder under it, and the cluster settings keep adaptive execution on."""

from fleetcast.session import cluster_settings, run_dir, shared_dir


def test_run_folders_are_unique_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/") == base
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")


def test_cluster_settings():
    conf = cluster_settings(4000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) >= 4000
