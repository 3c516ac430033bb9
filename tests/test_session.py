from gridledger.session import run_folder, shared_folder


def test_run_folders_live_in_the_shared_checkpoint_folder(spark):
    base = shared_folder(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    local = base[len("file:"):] if base.startswith("file:") else base
    assert a != b
    assert a.startswith(local) and b.startswith(local)
    assert spark.sparkContext.getCheckpointDir() == base
