"""Tests for file sources, tables and the shared directory. Random and corrupt bytes are synthetic test data."""

import gzip
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from searchlake import workspace
from searchlake.sources import catalog, storage
from searchlake.sources.landing import land, read_landed
from searchlake.sources.line_files import read_first_lines, read_lines
from searchlake.sources.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    fail_once,
    collect_rows,
    snapshot_files,
    write_files,
)


def test_read_lines_splits_large_file_across_tasks_without_data_loss(spark, tmp_path):
    rng = random.Random(0)
    content = (
        b"\xef\xbb\xbf"
        + rng.randbytes(3 << 20)
        + b"x" * (3 << 20)
        + b"\n\n"
        + rng.randbytes(1 << 20)
        + b"end"
    )
    lines = read_lines(
        spark, write_files(tmp_path, {"_big": content, "empty": b""})
    ).withColumn("task", F.spark_partition_id())
    rows = sorted(collect_rows(lines))
    assert [line for _, _, line, _ in rows] == content.split(b"\n")
    assert all(content.startswith(line, offset) for _, offset, line, _ in rows)
    assert len({task for *_, task in rows}) > 3


def test_read_lines_selects_only_top_level_csv_files(spark, tmp_path):
    csv_names = ["a.csv", "B.CSV", "_c.csv", ".d.csv", "e [1] 100%: ñ.csv"]
    folder = write_files(
        tmp_path,
        dict.fromkeys(
            [*csv_names, "f.txt", "g.csv.bak", "sub/h.csv", "dir.csv/i.csv"],
            "1\n2\n3\n",
        ),
    )
    assert_same_rows(
        read_lines(spark, folder, csv_only=True).select("file_name").distinct(),
        zip(csv_names),
    )
    assert_same_rows(
        read_first_lines(spark, f"{folder}/f.txt", 2),
        [("f.txt", 0, b"1"), ("f.txt", 2, b"2")],
    )


def test_concurrent_first_reads_succeed_in_inactive_session(spark, tmp_path):
    session = spark.newSession()
    folder = write_files(tmp_path, {"a": "1\n2\n"})
    assert (
        workspace.run_concurrently(
            session, [lambda: read_lines(session, folder).count()] * 8
        )
        == [2] * 8
    )


def test_landing_preserves_lines_and_overwrites_previous_copy(spark, tmp_path):
    lines = ["\ufeffmarked", "", ' a , "b\r', "\0", "twice", "twice"]
    source = write_files(
        tmp_path / "sales",
        {"a.csv": "\n".join(["header", *lines]), "old.csv": "header\nstale\n"},
    )
    land(spark, source, str(tmp_path / "landing"))
    write_files(tmp_path / "sales", {"old.csv": "header\n"})
    landing_dir = land(spark, source, str(tmp_path / "landing"))
    assert landing_dir.endswith("/landing/sales")
    assert_same_rows(read_landed(spark, landing_dir).select("line_text"), zip(lines))
    assert b"twice\ntwice\n" in b"".join(
        map(gzip.decompress, snapshot_files(tmp_path / "landing", "part-*").values())
    )


@pytest.mark.parametrize(
    ("path", "error"),
    [("", ValueError), ("  ", ValueError), ("/no/such/path", FileNotFoundError)],
)
def test_landing_rejects_blank_or_missing_paths(spark, tmp_path, path, error):
    with pytest.raises(error):
        land(spark, path, str(tmp_path))


def test_overlap_check_resolves_symlinks(spark, tmp_path):
    write_files(tmp_path / "data", {"a.csv": "a"})
    (tmp_path / "link").symlink_to(tmp_path / "data")
    storage.check_no_overlap(f"file:{tmp_path}/data2", f"file:{tmp_path}/data")
    for output in ("link", "data/inside", "."):
        with pytest.raises(ValueError, match="overlaps"):
            storage.check_no_overlap(
                f"file:{tmp_path}/{output}", f"file:{tmp_path}/data"
            )


def test_replace_table_allows_schema_change_and_rejects_overwriting_input(
    spark, tmp_path, database
):
    catalog.ensure_database(spark, database, str(tmp_path / "it's a 100% warehouse"))
    catalog.replace_table(spark.range(3), f"{database}.numbers")
    stored_df = catalog.replace_table(
        spark.range(1).select(F.lit("a").alias("letter")), f"{database}.numbers"
    )
    assert (
        tmp_path / "it's a 100% warehouse" / f"{database}.db" / "numbers" / "_SUCCESS"
    ).exists()
    with pytest.raises(ValueError, match="overlaps"):
        catalog.replace_table(stored_df, f"{database}.numbers")
    assert collect_rows(spark.table(f"{database}.numbers")) == [("a",)]


@pytest.mark.parametrize("name", ["", " ", None, "a.b", "a`; DROP"])
def test_invalid_names_are_rejected(name):
    with pytest.raises(ValueError, match="not a valid name"):
        catalog.validate_name(name)


def test_interrupted_partition_swap_recovers_on_next_access(
    spark, tmp_path, monkeypatch
):
    def open_table() -> PartitionedTable:
        return PartitionedTable(
            spark,
            str(tmp_path),
            "id bigint",
            "parity",
            (F.col("id") % 2).cast("string"),
        )

    open_table().replace_all(spark.range(4))
    fail_once(monkeypatch, PartitionedTable, "_overwrite_partitions")
    with pytest.raises(InterruptedError):
        open_table().rewrite_partitions(
            open_table().read(["0"]).select((F.col("id") + 10).alias("id"))
        )
    (tmp_path / "data" / "parity=0").rename(tmp_path / "lost in the stop")
    assert_same_rows(open_table().read(), zip([10, 1, 12, 3]))


def test_compaction_preserves_duplicates_and_writes_files_near_target_size(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), "text string", "all", F.lit("rows"))
    batch = spark.range(0, 4000, numPartitions=8).selectExpr(
        "sha1(string(id % 3900)) AS text"
    )
    for salt in "abc":
        table.append(
            batch.withColumn("text", F.sha1(F.concat("text", F.lit(salt)))),
            gather=False,
        )
    rows = collect_rows(table.read())
    table.compact(file_bytes=100_000)
    files = snapshot_files(tmp_path, "part-*")
    assert all(60_000 < len(content) < 120_000 for content in files.values())
    assert_same_rows(table.read(), rows)
    table.compact(file_bytes=100_000)
    assert snapshot_files(tmp_path, "part-*") == files


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = workspace.IterationCheckpoint(spark)
    stale_files = []
    state = checkpoint.store(lambda: spark.range(3))

    def compute_next_state():
        next_state = workspace.materialize(state.selectExpr("id + 1 AS id"))
        stale_files.extend(catalog.input_files(next_state) + catalog.input_files(state))
        return next_state

    for _ in range(2):
        state = checkpoint.store(compute_next_state)
    assert_same_rows(state, zip([2, 3, 4]))
    assert stale_files and not any(map(storage.list_files, stale_files))


def test_scratch_scope_cleans_up_only_its_own_resources(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        scratch_db = catalog.create_scratch_database(spark)
        [files] = workspace.run_concurrently(
            spark, [lambda: catalog.input_files(workspace.materialize(outer_df))]
        )
        assert all(
            file.replace("file://", "file:").startswith(workspace.get_shared_dir(spark))
            for file in files
        )
    assert files and not any(map(storage.list_files, files))
    assert outer_df.count() == 3 and not spark.catalog.databaseExists(scratch_db)


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)
