import time
from pathlib import Path

from scrapelake.workspace import SHUFFLE_CLEANUP_KEY, materialize


def shuffle_files(spark) -> set[str]:
    """Shuffle files that the local session keeps on disk."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file.name for folder in folders for file in Path(folder.getPath()).glob("*/shuffle_*.data")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_KEY)
    table = materialize(spark, spark.range(10_000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert table.count() == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == setting
