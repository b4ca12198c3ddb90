"""The monthly run: expert bookings, members, activity and KPIs, in that order.

Steps communicate only through stored tables. A failed step leaves its table unchanged and stops
the run; earlier steps are not rolled back.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from cohortmart.functions.text import fill_null_label
from cohortmart.operators.sets import union_all
from cohortmart.plans import steps
from cohortmart.plans.store import MartStore
from cohortmart.settings import Settings
from cohortmart.sources.raw import RawTables
from cohortmart.sources.tables import CommitMarker

LOAD_STEPS = ("experts", "members", "activity")
STEPS = (*LOAD_STEPS, "kpis")

logger = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """A step of the monthly run failed. The original exception is chained as the cause."""

    def __init__(self, step: str):
        super().__init__(f"the {step} step failed and its table is unchanged")
        self.step = step


def refresh_mart(
    store: MartStore,
    raw: RawTables,
    settings: Settings,
    selected_steps: Collection[str] = STEPS,
    run_id: str | None = None,
) -> list[str]:
    """Run the selected steps in pipeline order, and return the names of those that ran.

    The stored tables of unselected steps are reused as is.

    Args:
        run_id: Identifier for this run. Rerunning the same steps with the same id resumes from the
            first unpublished step. If omitted, every selected step runs.
    """
    if unknown := set(selected_steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEPS}")
    ordered_steps = [step for step in STEPS if step in selected_steps]
    # The year is the only setting that affects the loaded data, so a later restart can reuse it.
    load_marker = CommitMarker(
        "monthly", f"{run_id}: {ordered_steps} for {settings.year.label}"
    )
    report_marker = CommitMarker(
        "monthly", f"{run_id}: {ordered_steps} with {settings}"
    )
    loaders = {
        "experts": lambda: steps.refresh_expert_bookings(
            store, raw["expert_raw"], settings, load_marker
        ),
        "members": lambda: steps.rebuild_members(
            store, raw["roster"], settings.strict, load_marker
        ),
        "activity": lambda: steps.reload_activity(
            store, raw, strict=settings.strict, mark=load_marker
        ),
        "kpis": lambda: steps.publish_kpis(store, settings, report_marker),
    }
    targets = {
        "experts": (store.expert_bookings, load_marker),
        "members": (store.member_dim, load_marker),
        "activity": (store.activity, load_marker),
        "kpis": (store.kpi_report, report_marker),
    }
    executed_steps = []
    for step in ordered_steps:
        table, expected_marker = targets[step]
        if run_id is not None and not executed_steps and table.has(expected_marker):
            logger.info("step %s was already published by run %s", step, run_id)
            continue
        logger.info("running step %s", step)
        try:
            loaders[step]()
        except Exception as error:
            raise StepFailedError(step) from error
        executed_steps.append(step)
    return executed_steps


def get_row_counts(store: MartStore) -> DataFrame:
    """Return the current row count of each loaded table, and the number of linked facts."""
    not_applicable = lit(None).cast("bigint")
    tables = {
        "expert_bookings": (store.expert_bookings, not_applicable),
        "member_dim": (store.member_dim, not_applicable),
        "activity": (store.activity, count("student_id")),
    }
    columns = "table_name", "row_count", "linked_rows"
    return union_all(
        table.read().agg(lit(name), count("*"), linked_count).toDF(*columns)
        for name, (table, linked_count) in tables.items()
    )


def summarize_mart(store: MartStore) -> DataFrame:
    """Return the mart's current row counts and KPIs, with one `total` per `item` and `slice`."""

    def label_cols(item: str, slice_col: Column) -> list[Column]:
        return [lit(item).alias("item"), slice_col.alias("slice")]

    total = count("*").alias("total")
    source = col("source_system")
    facts = store.activity.read()
    year = fill_null_label("academic_year", "none")
    kpis = store.kpi_report.read().select("kpi", "slice", "members")
    return union_all(
        [
            store.expert_bookings.read()
            .groupBy(label_cols("expert_bookings", year))
            .agg(total),
            store.member_dim.read().agg(*label_cols("member_dim", lit("all")), total),
            facts.groupBy(label_cols("activity", source)).agg(total),
            facts.dropna(subset="student_id")
            .groupBy(label_cols("linked_activity", source))
            .agg(total),
            kpis.toDF("item", "slice", "total"),
        ]
    )
