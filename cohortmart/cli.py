"""Build a membership mart from raw feeds and report its KPIs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortmart.operators.validation import DataError
from cohortmart.plans import merges, monthly, steps
from cohortmart.plans.store import MartStore
from cohortmart.quality.loads import find_load_blockers
from cohortmart.session import get_session
from cohortmart.settings import Settings
from cohortmart.sources.csv_files import read_export_files
from cohortmart.sources.raw import RawTables
from cohortmart.sources.scratch import temporary

PREVIEW_ROWS = 100

logger = logging.getLogger("cohortmart")


def _show_summary(summary: DataFrame) -> None:
    """Print a summary table in full. Assumes only a few rows per month or term."""
    with temporary(summary) as df:
        df.orderBy(df.columns).show(df.count(), truncate=False)


def _load_raw_tables(store: MartStore, raw_dir: str) -> RawTables:
    overrides = (
        {"expert_raw": store.expert_raw.read()} if store.expert_raw.exists() else {}
    )
    return RawTables(store.spark, raw_dir, verify_layout=True, **overrides)


def init(spark: SparkSession, args: argparse.Namespace) -> int:
    """Initialize a mart with historical expert bookings that exports no longer include."""
    store = MartStore(spark, args.mart)
    if store.expert_bookings.exists():
        logger.error(
            "%s exists already and was left as it is", store.expert_bookings.path
        )
        return 1
    store.expert_bookings.overwrite(
        _load_raw_tables(store, args.raw)["expert_bookings"]
    )
    return 0


def load_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a folder of expert booking CSV files as the export for subsequent runs."""
    store = MartStore(spark, args.mart)
    if args.merge and not store.expert_raw.exists():
        logger.error("load a complete export before merging a partial one")
        return 1
    load_fn = merges.merge_expert_export if args.merge else steps.load_expert_export
    load_fn(store, read_export_files(spark, args.csv), args.strict)
    return 0


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count and preview the values that would fail a strict run; exit with 1 if there are any."""
    store = MartStore(spark, args.mart)
    raw = _load_raw_tables(store, args.raw)
    stored = store.expert_bookings.read()
    result = find_load_blockers(
        raw["roster"], stored, raw["expert_raw"], args.settings.year
    )
    with temporary(result.findings) as findings:
        if args.findings:
            findings.write.parquet(args.findings)
        if blocker_count := findings.count():
            findings.orderBy(findings.columns).show(PREVIEW_ROWS, truncate=False)
    hint = (
        f"all are in {args.findings}"
        if args.findings
        else "--findings FOLDER stores them all"
    )
    print(f"{blocker_count} blocker(s); {hint}")
    return int(blocker_count > 0)


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all or selected monthly steps and print a summary of the mart."""
    store = MartStore(spark, args.mart)
    monthly.refresh_mart(
        store, _load_raw_tables(store, args.raw), args.settings, args.steps, args.run_id
    )
    _show_summary(monthly.summarize_mart(store))
    return 0


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the seven KPIs from the stored tables without modifying the mart."""
    store = MartStore(spark, args.mart)
    if not store.member_dim.exists():
        logger.error(
            "there is no member dimension under %s; run refresh first", store.root
        )
        return 1
    _show_summary(steps.build_kpi_report_from_store(store, args.settings))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    time_arg = {"type": datetime.fromisoformat, "metavar": "TIME"}
    options = {
        "--mart": {"required": True, "help": "folder of the stored tables"},
        "--raw": {
            "required": True,
            "help": "folder of the raw tables, as <name>.parquet",
        },
        "--csv": {"required": True, "help": "folder of the export's CSV files"},
        "--findings": {
            "metavar": "FOLDER",
            "help": "new folder for all findings, as Parquet",
        },
        "--merge": {
            "action": "store_true",
            "help": "the export is partial: upsert it by id",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on malformed rows; do not quarantine",
        },
        "--steps": {"nargs": "+", "choices": monthly.STEPS, "default": monthly.STEPS},
        "--run-id": {"help": "names the run, so that repeating the command resumes it"},
        "--as-of": time_arg
        | {"default": datetime.now(), "help": "local time (default: now)"},
        "--since": time_arg | {"help": "start of monthly KPIs (default: 1 September)"},
        "--school-prefix": {
            "default": Settings.school_prefix,
            "help": "marks the home schools",
        },
        "--window-days": {
            "type": int,
            "default": Settings.window_days,
            "help": "activity window",
        },
    }
    report_options = ["--as-of", "--since", "--school-prefix", "--window-days"]
    commands = {
        init: ["--raw"],
        load_export: ["--csv", "--merge", "--strict"],
        check: ["--raw", "--as-of", "--findings"],
        refresh: ["--raw", "--steps", "--run-id", "--strict", *report_options],
        report: report_options,
    }
    parser = argparse.ArgumentParser(prog="cohortmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in ["--mart", *option_names]:
            subparser.add_argument(option, **options[option])
    return parser


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    kwargs = {
        f.name: getattr(args, f.name) for f in fields(Settings) if hasattr(args, f.name)
    }
    try:
        args.settings = Settings(**kwargs) if "as_of" in kwargs else None
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.command(spark or get_session(), args)
    except monthly.StepFailedError as error:
        logger.error("%s: %s", error, error.__cause__)
    except DataError as error:
        logger.error("%s", error)
    return 1
