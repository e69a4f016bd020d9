"""Writing jobs work in fresh folders under the session's checkpoint folder."""

from subledger.session import shared_dir


def test_shared_dir_is_fresh_and_under_the_checkpoint_folder(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert base
    a, b = shared_dir(spark, "load"), shared_dir(spark, "load")
    assert a != b
    plain = base[len("file:"):] if base.startswith("file:") else base
    assert a.startswith(plain) and b.startswith(plain)
    assert "load-" in a
