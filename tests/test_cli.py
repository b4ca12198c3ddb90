"""Test the CLI commands end to end, from an empty mart to a report."""

import pytest

from cohortmart.cli import main
from tests.messy_tables import csv_record
from tests.support import multiset, collect_rows, write_tables
from tests.worked_example import exported

AS_OF_ARGS = ["--as-of", "2026-06-30 12:00"]


@pytest.fixture
def run(spark, store):
    return lambda command, *options: main(
        [command, "--mart", store.root, *options], spark
    )


def test_init_check_refresh_and_report(run, store, example_dir, capsys):
    raw_args = ["--raw", example_dir]
    assert run("report") == 1
    assert [run("init", *raw_args), run("init", *raw_args)] == [0, 1]
    assert run("check", *raw_args, *AS_OF_ARGS) == 0
    assert run("refresh", *raw_args, *AS_OF_ARGS, "--strict") == 0
    assert store.activity.read().count() == 13
    capsys.readouterr()
    assert run("report", *AS_OF_ARGS) == 0
    assert "|total_members|all|4|" in capsys.readouterr().out.replace(" ", "")


def test_loaded_export_overrides_raw_export(run, store, example_dir, tmp_path, capsys):
    # The second booking's graduation year is deliberately unparseable.
    rows = exported("good", "a@x", "2026-01-05"), exported(
        "bad", "a@x", "2026-01-05", year="soon"
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "export.csv").write_text("\n".join(map(csv_record, rows)))
    options = ["--raw", example_dir, *AS_OF_ARGS]

    load_args = ["load-export", "--csv", str(tmp_path / "csv")]
    assert [
        run(*load_args, "--merge"),
        run(*load_args),
        run(*load_args, "--merge"),
    ] == [1, 0, 0]
    assert run("check", *options) == 1
    assert "soon" in capsys.readouterr().out
    assert run("refresh", *options, "--steps", "experts", "--strict") == 1
    assert run("refresh", *options, "--steps", "experts") == 0
    assert collect_rows(store.expert_bookings.read(), "unique_id") == multiset(
        [("good",)]
    )


def test_refresh_fails_on_renamed_input_column(run, store, example, tmp_path, caplog):
    renamed_df = example["roster"].withColumnRenamed("school_affiliation_1", "school")
    renamed_df.write.parquet(str(tmp_path / "roster.parquet"))
    assert run("refresh", "--raw", str(tmp_path), "--steps", "members") == 1
    assert "school_affiliation_1" in caplog.text
    assert not store.member_dim.exists()


def test_invalid_settings_exit_with_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("report", "--window-days", "0")
    assert "window_days must be at least 1" in capsys.readouterr().err


def test_check_writes_all_blockers_to_findings(spark, run, tmp_path, capsys):
    # These graduation years are deliberately unparseable.
    rows = [
        exported(f"id{n}", "a@x", "2026-01-05", year=f"year {n}") for n in range(1500)
    ]
    raw_dir = write_tables(tmp_path, {"expert_raw": rows})
    findings_dir = str(tmp_path / "findings")
    assert run("check", "--raw", raw_dir, *AS_OF_ARGS, "--findings", findings_dir) == 1
    assert "1500 blocker(s)" in capsys.readouterr().out
    assert spark.read.parquet(findings_dir).count() == 1500
