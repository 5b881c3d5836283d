import os

from tidewater.workspace import checkpoint_root, run_folder


def test_outputs_go_under_the_configured_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_a_fresh_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/job/")
    assert not os.path.exists(a)  # the job's writer creates it, wherever its file system is
