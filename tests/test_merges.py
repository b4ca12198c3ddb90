"""Corrections between monthly runs are idempotent and match a full rebuild."""

import random
from unittest.mock import patch

import pytest

from cohortmart.mart import activity
from cohortmart.mart.feeds import fact_fingerprints
from cohortmart.mart.members import build_member_dim
from cohortmart.mart.views import Mart
from cohortmart.operators.validation import ConstraintError, RejectedRowsError
from cohortmart.plans import consolidation, merges, monthly, rollover, steps
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables
from cohortmart.sources.schemas import (
    ACTIVITY,
    EXPERT_BOOKINGS,
    EXPERT_EXPORT,
    EXPERT_RAW,
    ROSTER,
)
from tests.messy_tables import csv_record, generate_messy_tables
from tests.support import multiset, files_scanned, make_df, collect_rows, write_tables
from tests.worked_example import ADA, LAW, booking, enrolment, exported, stored


def test_export_merge_upserts_latest_valid_record_per_id(spark, store, either_plan):
    old = [{"unique_id": key, "agenda": "old"} for key in ("a", "a", "b", None)]
    store.expert_raw.overwrite(make_df(spark, EXPERT_RAW, old))
    new = [
        {"unique_id": "a", "agenda": "first"},
        {"unique_id": "a"},
        {"unique_id": "c"},
        {},
    ]
    lines = [*map(csv_record, new), csv_record({"unique_id": "b"}) + ",extra"]
    records = make_df(
        spark, EXPERT_EXPORT, [(n, "f.csv", line) for n, line in enumerate(lines)]
    )

    with pytest.raises(RejectedRowsError):
        merges.merge_expert_export(store, records, strict=True)
    assert collect_rows(store.expert_raw.read()) == collect_rows(
        make_df(spark, EXPERT_RAW, old)
    )
    merged = merges.merge_expert_export(store, records)
    unchanged = [("b", "old", "kept"), (None, "old", "kept")]
    changed = [("a", None, "updated"), ("c", None, "inserted")]
    assert collect_rows(merged, "unique_id", "agenda", "merge_action") == multiset(
        unchanged + changed
    )
    reasons = collect_rows(
        store.rejected("expert_export").read(), "record_no", "reason"
    )
    assert reasons == multiset(
        [(3, "missing unique_id"), (4, "36 fields instead of 35")]
    )
    merges.merge_expert_export(store, records)
    assert collect_rows(store.expert_raw.read()) == collect_rows(
        merged.drop("merge_action")
    )


def test_closed_year_merge_upserts_by_id_without_rewriting_other_years(
    spark, store, either_plan
):
    history = [
        stored("moved", "old@x", "2025-06-01", None),
        stored("only stored", "a@x", "2025-01-01", "2024-2025"),
        stored("ancient", "a@x", "2023-01-01", "2022-2023"),
    ]
    store.expert_bookings.overwrite(make_df(spark, EXPERT_BOOKINGS, history))
    original_files = store.expert_bookings.read(["2022-2023"]).inputFiles()
    versions = [
        exported("moved", email, "2025-07-01")
        for email in ("new@x", "new@x", "other@x")
    ]
    ignored = [
        exported("open year", "a@x", "2025-09-01"),
        exported(None, "a@x", "2025-07-01"),
    ]
    export = make_df(spark, EXPERT_RAW, versions + ignored)

    for _ in range(2):
        merges.merge_closed_year_changes(store, export, DEFAULT_SETTINGS)
        assert collect_rows(
            store.expert_bookings.read(), "unique_id", "booker_email"
        ) == multiset(
            [
                ("moved", "new@x"),
                ("moved", "other@x"),
                ("only stored", "a@x"),
                ("ancient", "a@x"),
            ]
        )
    assert store.expert_bookings.read(["2022-2023"]).inputFiles() == original_files


def test_merge_recovers_late_august_booking_missed_at_rollover(spark, store):
    july = exported("july", "a@x", "2026-07-10")
    august = exported("august", "a@x", "2026-08-20")
    september = make_df(
        spark, EXPERT_RAW, [july, august, exported("next", "a@x", "2026-09-01")]
    )
    report = rollover.refresh_across_rollover(
        store, make_df(spark, EXPERT_RAW, [july]), september, DEFAULT_SETTINGS.year
    )
    assert collect_rows(report) == multiset(
        [("2025-2026", 1, 1, 1), ("2026-2027", 0, 1, 0)]
    )
    merges.merge_closed_year_changes(
        store, september, Settings(DEFAULT_SETTINGS.year.end)
    )
    missing_counts = rollover.missed_bookings(store.expert_bookings.read(), september)
    assert collect_rows(missing_counts, "missed_bookings") == multiset([(0,), (0,)])


def test_out_of_order_roster_upsert_matches_full_rebuild(spark, store, either_plan):
    rows = generate_messy_tables(seed=4)["roster"]
    random.Random(1).shuffle(rows)
    existing = make_df(spark, ROSTER, rows[:200])
    incoming = make_df(spark, ROSTER, rows[200:])
    steps.rebuild_members(store, existing)
    before = collect_rows(store.member_dim.read())
    expected = build_member_dim(existing.union(incoming))

    change_log = merges.upsert_members(store, existing, incoming)
    assert collect_rows(store.member_dim.read()) == collect_rows(expected)
    assert collect_rows(change_log, "contact_id") == multiset(
        row[:1] for row in collect_rows(expected) - before
    )
    assert merges.upsert_members(store, existing, incoming).isEmpty()
    assert collect_rows(store.member_dim.read()) == collect_rows(expected)


def test_relinking_matches_full_rebuild(spark, store, tmp_path, either_plan):
    tables = generate_messy_tables(seed=5)
    data_dir = write_tables(tmp_path, tables)
    raw = RawTables(spark, data_dir)
    store.expert_bookings.overwrite(raw["expert_bookings"])
    stale = RawTables(
        spark, data_dir, roster=make_df(spark, ROSTER, tables["roster"][:100])
    )
    monthly.refresh_mart(store, stale, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    steps.rebuild_members(store, raw["roster"])

    changes = merges.relink_activity(store, raw)
    assert {row.link_change for row in changes.collect()} == {
        "linked",
        "unlinked",
        "moved",
    }
    assert collect_rows(store.activity.read()) == collect_rows(
        Mart(raw, DEFAULT_SETTINGS).activity
    )
    assert merges.relink_activity(store, raw).isEmpty()


def test_relinking_removes_links_to_deleted_members(store, example):
    monthly.refresh_mart(store, example, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    steps.rebuild_members(store, example["roster"].filter("contact_id <> 'c1'"))
    members = store.member_dim.read()
    assert merges.find_orphan_member_ids(store.activity.read(), members).collect() == [
        ("c1",)
    ]
    merges.relink_activity(store, example)
    assert merges.find_orphan_member_ids(store.activity.read(), members).isEmpty()


def test_relinking_compares_only_facts_that_can_change(
    spark, store, tmp_path, large_plans
):
    roster = [enrolment(c, "2026 Spring", None, "T", ADA, LAW, f"{c}@x") for c in "ab"]
    bookings = [booking(f"settled{n}", "a@x", None) for n in range(200)]
    bookings += [booking("guest", "c@x", None), booking("joined", "b@x", None)]
    bookings += [
        booking("edited", "c@x", "2026-01-01"),
        booking("edited", "b@x", "2026-01-02"),
    ]
    raw = RawTables(
        spark, write_tables(tmp_path, {"roster": roster, "bookings": bookings})
    )
    steps.rebuild_members(store, raw["roster"].filter("contact_id = 'a'"))
    steps.reload_activity(store, raw)
    steps.rebuild_members(store, raw["roster"])

    with patch.object(
        activity, "link_candidates", wraps=activity.link_candidates
    ) as link_spy:
        changes = merges.relink_activity(store, raw)
    assert collect_rows(changes, "event_key") == multiset(
        [("oncehub_joined",), ("oncehub_edited",)]
    )
    assert set(collect_rows(link_spy.call_args.args[0], "source_record_id")) == {
        ("joined",),
        ("edited",),
    }


def test_relinking_selects_candidates_in_one_pass(store, example, large_plans):
    steps.reload_activity(store, example)
    steps.rebuild_members(store, example["roster"])
    fact_files = store.activity.read().inputFiles()
    with files_scanned() as paths:
        changes = merges.relink_activity(store, example)
    assert not changes.isEmpty()
    assert sum(path in fact_files for path in paths) == 3
    assert sum(path.endswith("/bookings.parquet") for path in paths) == 2


def test_relinking_handles_edge_cases_and_changed_feeds(
    spark, store, tmp_path, either_plan
):
    roster = [enrolment(c, "2026 Spring", None, "T", ADA, LAW, f"{c}@x") for c in "ab"]
    bookings = [booking("copied", "b@x", None)] * 2 + [booking(None, "b@x", None)]
    bookings += [booking("edited", "b@x", None), booking("not stored", "a@x", None)]
    raw = RawTables(
        spark, write_tables(tmp_path, {"roster": roster, "bookings": bookings})
    )
    steps.rebuild_members(store, raw["roster"])
    # Synthetic stored facts: (email, student_id before relinking, student_id after relinking).
    cases = {
        "copied": ("b@x", None, "b"),
        "edited": ("guest@x", None, "b"),
        "right": ("a@x", "a", "a"),
        "wrong": ("a@x", "gone", "a"),
        "missed": ("a@x", None, "a"),
        "anonymous": (None, None, None),
        "unfounded": (None, "a", None),
    }
    facts = [
        (f"oncehub_{key}", "oncehub", key, "booking", None, email, None, None, before)
        for key, (email, before, _) in cases.items()
    ]
    store.activity.overwrite(make_df(spark, ACTIVITY, facts))

    changes = merges.relink_activity(store, raw)
    expected = [
        (f"oncehub_{key}", old, new)
        for key, (_, old, new) in cases.items()
        if old != new
    ]
    assert collect_rows(
        changes, "event_key", "old_student_id", "new_student_id"
    ) == multiset(expected)
    links = dict(
        store.activity.read().select("source_record_id", "student_id").collect()
    )
    assert links == {key: after for key, (*_, after) in cases.items()}


def test_relinking_raises_on_unresolved_orphan_member_id(spark, store, tmp_path):
    raw = RawTables(spark, write_tables(tmp_path, {}))
    assert merges.relink_activity(store, raw).isEmpty()
    # Synthetic corrupt fact: event_key does not match the record ID, so relinking cannot replace it.
    fact = ("oncehub_other", "oncehub", "1", "booking", None, "a@x", None, None, "gone")
    store.activity.overwrite(make_df(spark, ACTIVITY, [fact]))
    with pytest.raises(ConstraintError, match="linked to gone"):
        merges.relink_activity(store, raw)
    assert collect_rows(store.activity.read()) == multiset([fact])


def test_large_build_ranks_only_duplicate_records(spark, tmp_path, large_plans):
    bookings = [booking(str(n), "a@x", None) for n in (*range(200), 7)]
    raw = RawTables(spark, write_tables(tmp_path, {"bookings": bookings}))
    with patch.object(activity, "top_row", wraps=activity.top_row) as top_row_spy:
        facts = Mart(raw, DEFAULT_SETTINGS).activity
    assert collect_rows(facts, "source_record_id") == multiset(
        (str(n),) for n in range(200)
    )
    assert collect_rows(top_row_spy.call_args.args[0], "source_record_id") == {
        ("7",): 2
    }


def test_feeds_and_facts_have_the_same_fingerprints(spark, tmp_path):
    feeds = Mart(
        RawTables(spark, write_tables(tmp_path, generate_messy_tables(seed=5))),
        DEFAULT_SETTINGS,
    ).feeds()
    assert collect_rows(feeds.fingerprints()) == collect_rows(
        fact_fingerprints(feeds.candidates())
    )


def test_consolidation_is_idempotent_and_rejects_orphan_member_ids(
    spark, store, tmp_path
):
    duplicates = [
        enrolment(c, "2026 Spring", None, "T", ADA, LAW, f"{c}@x", "ada@x")
        for c in "ab"
    ]
    tables = {"roster": duplicates, "bookings": [booking("1", "b@x", None)]}
    raw = RawTables(spark, write_tables(tmp_path, tables))
    monthly.refresh_mart(store, raw, DEFAULT_SETTINGS, ["members", "activity"])
    with pytest.raises(ConstraintError, match="not a member"):
        consolidation.consolidate_duplicate_members(
            store, raw["roster"].filter("contact_id = 'a'")
        )
    assert store.member_dim.read().count() == 2
    for _ in range(2):
        consolidation.consolidate_duplicate_members(store, raw["roster"])
        assert collect_rows(store.member_dim.read(), "contact_id") == multiset([("a",)])
        assert collect_rows(store.activity.read(), "student_id") == multiset([("a",)])
