"""Tests for output directories, checkpoints and KeyedTable."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from geocensus.sources.keyed_table import KeyedTable
from geocensus.storage import Location, OutputFolder, materialize, get_shared_dir


def test_write_table_overwrites_only_its_own_directories(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    outputs = OutputFolder(Location(spark, str(tmp_path)))
    outputs.write_table(spark.range(5), "ours")
    assert outputs.write_table(spark.range(2), "ours").count() == 2
    with pytest.raises(FileExistsError, match="theirs"):
        outputs.write_table(spark.range(2), "theirs")
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"


def test_materialize_writes_checkpoints_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark).path).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert materialized_df.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        Location(spark, str(tmp_path)),
        {"k": "string", "version": "bigint"},
        ["k"],
        ["version"],
    )


def test_upsert_keeps_latest_version_across_out_of_order_batches(
    spark, table, tmp_path
):
    rng, expected = random.Random(0), {}
    assert table.read().count() == 0
    for _ in range(19):
        rows = [
            (rng.choice(["a", "b", "c", None]), rng.randrange(1000)) for _ in range(3)
        ]
        table.upsert(spark.createDataFrame(rows, "k string, version long"))
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert dict(table.read().collect()) == dict(table.compact().collect()) == expected
    assert spark.read.parquet(str(max(tmp_path.glob("*-snapshot")))).count() == len(
        expected
    )


def test_uncommitted_batch_is_ignored_and_committed_batch_is_not_reapplied(
    spark, table, tmp_path
):
    def upsert(version: int, batch: int) -> None:
        table.upsert(
            spark.createDataFrame([("a", version), ("b", version)], ["k", "version"]),
            batch,
        )

    upsert(1, batch=0)
    upsert(9, batch=1)
    (max(tmp_path.glob("*-changes")) / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 1, "b": 1}
    upsert(2, batch=1)
    upsert(3, batch=1)
    assert dict(table.compact().collect()) == {"a": 2, "b": 2}
    assert table.read(spark.createDataFrame([("b",)], ["k"]), before=1).collect() == [
        ("b", 1)
    ]


def test_superseded_directories_are_unused_by_reads_and_replays(spark, table):
    assert table.superseded() == []
    for batch in range(4):
        table.upsert(spark.createDataFrame([("a", batch)], ["k", "version"]))
        if batch == 1:
            table.compact()
    superseded_paths = [folder.path for folder in table.superseded()]
    assert [path[-9:] for path in superseded_paths] == ["0-changes", "1-changes"]
    assert not any(
        path in file
        for path in superseded_paths
        for file in table.read().union(table.read(before=3)).inputFiles()
    )


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        Location(spark, str(tmp_path)),
        {"k": "bigint", "v": "bigint"},
        ["k"],
        range_bytes=40_000,
    )
    table.upsert(spark.range(40_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    for batch in range(1, 19):
        table.upsert(spark.sql(f"SELECT {batch % 5}L AS k, {batch}L AS v"))
    assert [part.name[-11:] for part in sorted(tmp_path.glob("*-s*"))] == [
        "00-snapshot",
        "016-since-1",
    ]

    actual = table.read(spark.sql("SELECT 3 AS k"))
    assert actual.collect() == [(3, 18)] and table.read(
        spark.sql("SELECT 3 AS k"), before=16
    ).collect() == [(3, 13)]
    assert "PartitionFilters: [key_range" in actual._jdf.queryExecution().toString()
    assert len(list(tmp_path.glob("*-snapshot/key_range=*"))) >= 8
    assert table.read().count() == 40_000
    assert table.read(spark.range(0, 40_000, 1_000).toDF("k")).count() == 40
