"""Activity fact table: one row per booking or ticket, linked to a member by email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from cohortmart.functions.text import concat_key
from cohortmart.mart.feeds import Feeds
from cohortmart.operators.joins import HotKeySample, lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.operators.sizing import is_broadcastable
from cohortmart.sources.schemas import ACTIVITY

# Natural key of a record. The higher-cardinality column comes first to speed up sorting.
RECORD_KEY = ("source_record_id", "source_system")
# Columns that can differ between versions of a record.
VERSION_COLUMNS = ("event_at", "booked_at", "booker_email_norm", "booker_name")
# Deduplication order: best match rank first, then a deterministic tiebreaker.
MATCH_ORDER = ("match_rank", "contact_id")


def event_key() -> Column:
    """Build the fact key, which is unique across feeds and null if the record has no id."""
    return concat_key("_", col("source_system"), col("source_record_id"))


def to_candidates(facts: DataFrame) -> DataFrame:
    """Drop the key and member id so stored facts can be re-ranked against other versions."""
    return facts.drop("event_key", "student_id")


def match_candidates(
    candidates: DataFrame,
    owners: DataFrame,
    how: str = "left",
    addresses: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Join candidates to the output of `resolve_email_owners` on normalised email.

    Args:
        addresses: Output of `Feeds.addresses`, which is cheaper to sample for hot keys.
    """
    join_key = "booker_email_norm"
    salt_cols = ["source_record_id", "event_at"]
    lookup = owners.withColumnRenamed("email", join_key)
    return lookup_join(
        candidates, lookup, join_key, how, sample_from=addresses, spread_by=salt_cols
    )


def link_candidates(
    candidates: DataFrame,
    owners: DataFrame,
    addresses: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Deduplicate to one fact per record, keeping the version with the best member match.

    Records without an id are dropped. Unmatched records are kept with a null `student_id`.
    """
    matched = _match_keyed(candidates, owners, addresses)
    return _to_facts(top_row(matched, RECORD_KEY, [*MATCH_ORDER, *VERSION_COLUMNS]))


def _match_keyed(
    candidates: DataFrame, owners: DataFrame, addresses: DataFrame | HotKeySample | None
) -> DataFrame:
    valid_candidates = candidates.filter(isnotnull("source_record_id"))
    return match_candidates(valid_candidates, owners, "left", addresses)


def _to_facts(deduped: DataFrame) -> DataFrame:
    facts = deduped.withColumns(
        {"event_key": event_key(), "student_id": col("contact_id")}
    )
    return facts.select(ACTIVITY.names)


def build_activity(feeds: Feeds, owners: DataFrame) -> DataFrame:
    """Build the activity fact table. Records are not deduplicated across feeds.

    For large feeds, only records that may have multiple versions are shuffled for deduplication.
    """
    email_sample = HotKeySample(feeds.addresses(), "booker_email_norm")
    if is_broadcastable(email_sample.rows):
        return link_candidates(feeds.candidates(), owners, email_sample)
    unique, possible_duplicates = feeds.split_repeated()
    unique_facts = _to_facts(_match_keyed(unique.candidates(), owners, email_sample))
    return unique_facts.unionByName(
        link_candidates(possible_duplicates.candidates(), owners, email_sample)
    )


def member_activity(feeds: Feeds, owners: DataFrame) -> DataFrame:
    """Return the key, source, member and event time of the matched rows of `build_activity`.

    These columns are enough for most reports. Unmatched versions never outrank matched ones, and
    versions with the same rank, member and time produce identical rows here, so names and booking
    times are never read.
    """
    valid_candidates = feeds.candidates().filter(isnotnull("source_record_id"))
    matched = match_candidates(valid_candidates, owners, "inner", feeds.addresses())
    deduped = top_row(matched, RECORD_KEY, [*MATCH_ORDER, "event_at"])
    return deduped.select(
        event_key().alias("event_key"),
        *RECORD_KEY,
        "event_at",
        col("contact_id").alias("student_id"),
    )
