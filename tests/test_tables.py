"""Test that writes to stored tables are atomic."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cohortmart.operators.validation import ConstraintError
from cohortmart.sources import files, scratch
from cohortmart.sources.schemas import schema
from cohortmart.sources.tables import MAX_PENDING_WRITES, CommitMarker, StoredTable
from tests.support import multiset, make_df, collect_rows

TABLE_SCHEMA = schema(id="int", part="string", note="string")
SPECIAL_PARTITION_VALUE = "É/🙂=%*" * 99
INITIAL_ROWS = [
    (1, "a", "one"),
    (2, "b", "two"),
    (3, None, "null"),
    (4, "", "blank"),
    (5, SPECIAL_PARTITION_VALUE, "odd"),
]
CONSTRAINT_VIOLATIONS = [
    [(7, "a", "x"), (7, "a", "y")],
    [(None, "a", "x")],
    [(7, "a", None)],
]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, TABLE_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(
        spark, str(tmp_path / "t"), TABLE_SCHEMA, ("id",), ("note",), slice_by="part"
    )
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), TABLE_SCHEMA)
    assert not table.exists()
    assert (table.read().schema, table.read().collect()) == (TABLE_SCHEMA, [])


@pytest.mark.parametrize("value", ["a", None, "", SPECIAL_PARTITION_VALUE])
def test_partition_overwrite_does_not_rewrite_other_partitions(table, rows, value):
    other_rows = [row for row in INITIAL_ROWS if row[1] != value]
    other_files = set(table.read([row[1] for row in other_rows]).inputFiles())
    table.replace_slices([value], rows((9, value, "new")))
    assert collect_rows(table.read()) == multiset([*other_rows, (9, value, "new")])
    table.replace_slices([value], rows())
    assert collect_rows(table.read()) == multiset(other_rows)
    assert set(table.read().inputFiles()) == other_files


def test_partition_overwrite_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_slices(["a"], rows((9, "b", "stray")))
    assert collect_rows(table.read()) == multiset(INITIAL_ROWS)


@pytest.mark.parametrize("bad", CONSTRAINT_VIOLATIONS)
@pytest.mark.parametrize("write", [StoredTable.overwrite, StoredTable.upsert])
def test_constraints_are_validated_before_commit(table, rows, write, bad):
    with pytest.raises(ConstraintError):
        write(table, rows(*bad))
    assert collect_rows(table.read()) == multiset(INITIAL_ROWS)


def test_rejects_duplicate_keys_across_partitions(table, rows):
    with pytest.raises(ConstraintError):
        table.replace_slices(["a"], rows((2, "a", "also in b")))
    assert collect_rows(table.read()) == multiset(INITIAL_ROWS)


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    failing_note = when(col("id") < 900, "fine").otherwise(raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(
            spark.range(1000).withColumns({"part": lit("a"), "note": failing_note})
        )
    assert collect_rows(table.read()) == multiset(INITIAL_ROWS)


def test_readers_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    assert table.obsolete_folders() == []
    table.overwrite(rows((9, "a", "new")))
    assert collect_rows(snapshot_df) == multiset(INITIAL_ROWS)
    (obsolete_dir,) = table.obsolete_folders()
    assert all(obsolete_dir in file for file in snapshot_df.inputFiles())


@pytest.mark.parametrize("large", [False, True])
def test_upserts_and_deletes_match_dict_model(table, rows, large):
    rng = random.Random(1)
    padding_row = (100, "c", rng.randbytes(200_000 if large else 1).hex())
    expected = {row[0]: row for row in [*INITIAL_ROWS, padding_row]}
    table.overwrite(rows(*expected.values()))
    base_files = set(table.read().inputFiles())
    initial_obsolete_count = len(table.obsolete_folders())
    for step in range(MAX_PENDING_WRITES + 3):
        deleted_row, *upserted_rows = [
            (key, rng.choice("ab"), f"v{step}") for key in rng.sample(range(9), 3)
        ]
        table.upsert(rows(*upserted_rows), remove=rows(deleted_row))
        expected.pop(deleted_row[0], None)
        expected |= {row[0]: row for row in upserted_rows}
        assert collect_rows(table.read()) == multiset(expected.values())
    assert len(
        table.obsolete_folders()
    ) - initial_obsolete_count == MAX_PENDING_WRITES + (not large)
    assert (base_files <= set(table.read().inputFiles())) == large
    assert collect_rows(
        table.read_matching(rows(deleted_row, *upserted_rows))
    ) == multiset(upserted_rows)
    assert collect_rows(table.read(["a"])) == multiset(
        row for row in expected.values() if row[1] == "a"
    )
    table.replace_slices(["a"], rows())
    assert collect_rows(table.read()) == multiset(
        row for row in expected.values() if row[1] != "a"
    )


def test_append_requires_table_without_primary_key(table, rows):
    with pytest.raises(ValueError):
        table.append(rows(*INITIAL_ROWS))
    keyless_table = replace(table, key=())
    num_appends = 2 * MAX_PENDING_WRITES + 1
    for _ in range(num_appends):
        keyless_table.append(rows(*INITIAL_ROWS))
    assert collect_rows(keyless_table.read()) == multiset(
        INITIAL_ROWS * (num_appends + 1)
    )
    assert collect_rows(keyless_table.read(["a"])) == multiset(
        INITIAL_ROWS[:1] * (num_appends + 1)
    )
    assert len(keyless_table.obsolete_folders()) >= 2 * MAX_PENDING_WRITES


def test_commit_markers_are_tracked_per_writer(table, rows):
    table.upsert(rows(), CommitMarker("first", "1"))
    table.overwrite(rows(), CommitMarker("second", "7"))
    assert table.has(CommitMarker("first", "1")) and table.has(
        CommitMarker("second", "7")
    )
    assert not table.has(CommitMarker("first", "7"))


def test_add_missing_columns_is_metadata_only_and_idempotent(spark, tmp_path, rows):
    old_table = StoredTable(spark, str(tmp_path / "t"), schema(id="int", note="string"))
    old_table.overwrite(rows(*INITIAL_ROWS[:2]))
    old_files = old_table.read().inputFiles()
    new_table = replace(old_table, schema=TABLE_SCHEMA, slice_by="part")
    with pytest.raises(ValueError, match="older layout"):
        new_table.replace_slices(["a"], rows())
    assert new_table.add_missing_columns() == ["part"]
    assert new_table.add_missing_columns() == []
    assert new_table.read().inputFiles() == old_files
    new_table.replace_slices(["a"], rows(INITIAL_ROWS[0]))
    assert collect_rows(new_table.read()) == multiset(
        [(1, None, "one"), (2, None, "two"), INITIAL_ROWS[0]]
    )
    with pytest.raises(ValueError, match="another name or type"):
        old_table.add_missing_columns()


def test_version_file_is_never_overwritten(spark, tmp_path):
    files.create_text_atomically(spark, str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text_atomically(spark, str(tmp_path), "1.json", "second")
    assert files.read_text(spark, str(tmp_path / "1.json")) == "first"


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    with scratch.temporary(spark.range(3).coalesce(1)) as scratch_df:
        (file,) = scratch_df.inputFiles()
        assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file
        assert scratch_df.count() == 3
    assert not Path(file.removeprefix("file://")).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
