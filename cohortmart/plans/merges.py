"""Incremental merges of partial or late-arriving data between monthly runs.

Each merge is idempotent and atomic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cohortmart.functions.periods import timestamp_ntz_lit
from cohortmart.mart import activity, experts
from cohortmart.mart.feeds import Feeds, fact_fingerprints, open_feeds
from cohortmart.mart.identity import resolve_email_owners
from cohortmart.mart.members import build_member_dim
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.operators.sets import union_all
from cohortmart.operators.sieve import BloomFilter
from cohortmart.operators.validation import ConstraintError
from cohortmart.plans.store import MartStore
from cohortmart.settings import Settings
from cohortmart.sources.csv_export import parse_records, split_parsed_records
from cohortmart.sources.raw import RawTables
from cohortmart.sources.schemas import EXPERT_RAW
from cohortmart.sources.scratch import (
    materialize,
    release,
    materialize_if_needed,
    temporary,
)


def merge_expert_export(
    store: MartStore, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert a CSV export of new and edited bookings into the stored raw table.

    The last valid record for each `unique_id` replaces all stored rows with that id. Returns the
    merged rows with a `merge_action` of 'kept', 'updated' or 'inserted'.
    """
    parsed = materialize(parse_records(records, required=["unique_id"]))
    accepted, rejected = split_parsed_records(parsed)
    store.quarantine("expert_export", rejected, strict)

    stored = store.expert_raw.read()
    stored_ids = stored.select(
        "unique_id", lit("updated").alias("merge_action")
    ).distinct()
    latest = top_row(accepted, ["unique_id"], [desc("record_no")]).select(
        EXPERT_RAW.names
    )
    incoming = latest.join(stored_ids, "unique_id", "left").fillna(
        "inserted", "merge_action"
    )
    retained = lookup_join(
        stored, accepted.select("unique_id").distinct(), "unique_id", "left_anti"
    )
    merged = materialize(
        retained.withColumn("merge_action", lit("kept")).unionByName(incoming)
    )
    release(parsed)
    store.expert_raw.overwrite(merged)
    return merged.select(*EXPERT_RAW.names, "merge_action")


def merge_closed_year_changes(
    store: MartStore, expert_raw: DataFrame, settings: Settings
) -> None:
    """Upsert the export's bookings for closed academic years by `unique_id`.

    The export only partially covers those years, so a full reload would lose history. Only the
    years that gain or lose a row are rewritten.
    """
    closed_year_rows = expert_raw.filter(
        col(experts.START) < timestamp_ntz_lit(settings.year.start)
    )
    accepted, rejected = experts.conform_expert_bookings(closed_year_rows)
    store.quarantine("expert_raw/closed_years", rejected, settings.strict)

    incoming = materialize_if_needed(accepted.filter(isnotnull("unique_id")).distinct())
    incoming_ids = incoming.select("unique_id").distinct()
    booking_years = store.expert_bookings.read().select("unique_id", "academic_year")
    replaced = lookup_join(booking_years, incoming_ids, "unique_id", "left_semi")
    affected_years = (
        replaced.select("academic_year")
        .union(incoming.select("academic_year"))
        .distinct()
    )
    years = [row.academic_year for row in affected_years.collect()]
    retained = lookup_join(
        store.expert_bookings.read(years), incoming_ids, "unique_id", "left_anti"
    )
    store.expert_bookings.replace_slices(years, retained.unionByName(incoming))


def _join_changed_rows(
    new: DataFrame, old: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Return the new rows that differ from their stored row, with that row as the struct `old`."""
    joined = new.join(
        old.select(join_key, struct(*new.columns).alias("old")), join_key, how
    )
    return materialize(joined.filter(~struct(*new.columns).eqNullSafe(col("old"))))


def _is_changed(col_name: str) -> Column:
    return ~col(col_name).eqNullSafe(col("old")[col_name])


def upsert_members(
    store: MartStore, existing_roster: DataFrame, incoming_roster: DataFrame
) -> DataFrame:
    """Apply new roster rows from any term to the stored dimension and return a change log.

    Only the members in `incoming_roster` are rebuilt, and only those that changed are written.

    Args:
        existing_roster: Previously loaded roster rows; may include `incoming_roster`.
    """
    affected_ids = incoming_roster.select("contact_id").distinct()
    history = lookup_join(
        existing_roster, affected_ids, "contact_id", "left_semi"
    ).unionByName(incoming_roster)
    stored = store.member_dim.read_matching(affected_ids)
    changes = _join_changed_rows(
        build_member_dim(history), stored, "contact_id", "left"
    )
    store.member_dim.upsert(changes)

    is_update = isnotnull("old")
    changed_cols = [when(_is_changed(name), name) for name in sorted(stored.columns)]
    return changes.select(
        "contact_id",
        when(is_update, "updated").otherwise("inserted").alias("merge_action"),
        when(is_update, concat_ws(",", *changed_cols)).alias("changed_columns"),
        col("old.last_term").alias("old_last_term"),
        col("last_term").alias("new_last_term"),
    )


def find_orphan_member_ids(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `student_id` values in the facts that are missing from the dimension."""
    linked_ids = facts.select(col("student_id").alias("contact_id")).dropna().distinct()
    return linked_ids.join(members, "contact_id", "left_anti").toDF("student_id")


def _conflicting_record_filter(stored: DataFrame, feeds: Feeds) -> BloomFilter:
    """Build a Bloom filter of records with a feed version that differs from the stored one."""
    versions = feeds.fingerprints().unionByName(fact_fingerprints(stored))
    has_conflict = (F.min("version") != F.max("version")).alias("differ")
    return BloomFilter(
        versions.groupBy("record").agg(has_conflict).filter("differ").select("record")
    )


def _get_stored_links(stored: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the distinct pairs of email hash (`address`) and `student_id` in the stored facts.

    A pair is flagged `stale` if its `student_id` differs from the email's current owner.
    """
    links = stored.select(
        xxhash64("booker_email_norm").alias("address"), "student_id"
    ).distinct()
    owners_by_hash = owners.select(xxhash64("email").alias("address"), "contact_id")
    is_stale = ~col("student_id").eqNullSafe(col("contact_id"))
    return links.join(owners_by_hash, "address", "left").select(
        *links.columns, is_stale.alias("stale")
    )


def _stale_email_filter(links: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the email hashes that have at least one stale link."""
    return BloomFilter(links.filter("stale").select("address"))


def _get_relink_candidates(
    stored: DataFrame, feeds: Feeds, links: DataFrame
) -> DataFrame:
    """Return the facts that may change, plus competing feed versions with a null `event_key`."""
    conflict_filter = _conflicting_record_filter(stored, feeds)
    flagged = conflict_filter.flag(stored, xxhash64(*activity.RECORD_KEY), "contested")
    flagged = _stale_email_filter(links).flag(
        flagged, xxhash64("booker_email_norm"), "stale"
    )
    stored_candidates = flagged.filter("contested OR stale").select(stored.columns)
    feed_candidates = feeds.sifted(conflict_filter.passing).candidates()
    return stored_candidates.unionByName(feed_candidates, allowMissingColumns=True)


def relink_activity(store: MartStore, raw: RawTables) -> DataFrame:
    """Relink the stored facts after a dimension-only change, and return the changed links.

    The feeds are needed because a different version of a record may now be the best match. No
    records are inserted or deleted, and only changed facts are written. A fact can change only if
    its email has a different owner or its record has another version. Both cases are detected from
    hashes, and only those facts are materialized and relinked.
    """
    stored = store.activity.read()
    feeds = open_feeds(raw, store.expert_bookings.read)
    members = store.member_dim.read()
    with (
        temporary(resolve_email_owners(members)) as owners,
        temporary(_get_stored_links(stored, owners)) as links,
    ):
        versions = materialize(_get_relink_candidates(stored, feeds, links))
        stored_candidates = versions.filter(isnotnull("event_key"))
        relinked = activity.link_candidates(activity.to_candidates(versions), owners)
        changes = _join_changed_rows(relinked, stored_candidates, "event_key", "inner")
        # Every fact with a stale link is a candidate, so these cover all links in the updated table.
        link_dfs = (
            links.filter("NOT stale"),
            stored_candidates.join(changes, "event_key", "left_anti"),
            changes,
        )
        linked_ids = union_all(df.select("student_id") for df in link_dfs)
        if orphan := find_orphan_member_ids(linked_ids, members).head():
            raise ConstraintError(
                f"activity is linked to {orphan.student_id}, who is not a member"
            )
    store.activity.upsert(changes)

    old_id = col("old.student_id")
    new_id = col("student_id")
    change_type = (
        when(old_id.isNull(), "linked")
        .when(new_id.isNull(), "unlinked")
        .otherwise("moved")
    )
    return changes.filter(_is_changed("student_id")).select(
        "event_key",
        "source_system",
        old_id.alias("old_student_id"),
        new_id.alias("new_student_id"),
        change_type.alias("link_change"),
    )
