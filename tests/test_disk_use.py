"""Tests that long-running jobs free the disk space used by completed steps."""

from pathlib import Path
from candlemill.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    short_lived_shuffles,
)
from candlemill.sources.tables import read_table


def test_shuffle_files_are_deleted_after_action(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(100).repartition(3, "id"))
    assert list_shuffle_files() <= files_before
    assert (
        materialized_df.count() == 100
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )
