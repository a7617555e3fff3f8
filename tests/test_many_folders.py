"""Test partition overwrites that span multiple batches of directory renames."""

from pathlib import Path

import pytest

from greentally import storage
from greentally.sinks.folders import SWAP_BATCH_SIZE, replacing_partitions

NUM_PARTITIONS = 3 * SWAP_BATCH_SIZE + 1


def publish(spark, path, content):
    with replacing_partitions(spark, path) as staging_dir:
        for partition in range(NUM_PARTITIONS):
            Path(staging_dir, f"group={partition}").mkdir(parents=True)
            Path(staging_dir, f"group={partition}", "rows.csv").write_text(content)


def read_partition_contents(path):
    return [file.read_text() for file in Path(path).glob("*/rows.csv")]


def test_all_partitions_are_replaced(spark, out_dir):
    publish(spark, out_dir, "old")
    publish(spark, out_dir, "new")
    assert read_partition_contents(out_dir) == ["new"] * NUM_PARTITIONS


def test_failed_rename_rolls_back_all_batches(spark, out_dir, monkeypatch):
    publish(spark, out_dir, "old")
    original_move = storage.move

    def failing_move(session, source, target):
        if "_staging" in source and source.endswith("group=50"):
            raise OSError("refused")
        original_move(session, source, target)

    monkeypatch.setattr(storage, "move", failing_move)
    with pytest.raises(OSError, match="refused"):
        publish(spark, out_dir, "new")
    assert read_partition_contents(out_dir) == ["old"] * NUM_PARTITIONS
