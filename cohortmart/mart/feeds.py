"""Conform the three activity feeds to a common schema.

The conformed rows are *candidates*: they still include all versions and duplicates of each record.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, substring_index, when, xxhash64

from cohortmart.functions.text import concat_key, normalize_email
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.sets import union_all
from cohortmart.operators.sieve import BloomFilter
from cohortmart.operators.validation import REASON
from cohortmart.sources.raw import RawTables

# The source_system value of each feed, and the event_type of its facts.
ADVISING = "oncehub"
EXPERTS = "airtable"
EVENTS = "eventbrite"
EVENT_TYPES = {
    ADVISING: "booking",
    EXPERTS: "expert_booking",
    EVENTS: "event_registration",
}
SOURCES = tuple(EVENT_TYPES)

# The id column (required for the record key) and the email column of each feed table.
ID_COLUMNS = {
    "bookings": "id",
    "expert_bookings": "unique_id",
    "registrations": "attendee_id",
}
EMAIL_COLUMNS = {
    "bookings": "booker_email",
    "expert_bookings": "booker_email",
    "registrations": "email",
}
TABLE_SOURCES = {
    "bookings": ADVISING,
    "expert_bookings": EXPERTS,
    "registrations": EVENTS,
}


def attach_event_time(registrations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the event's `starts_at`, dropping registrations with no matching calendar event."""
    events = calendar.withColumnRenamed("id", "event_id")
    return lookup_join(
        registrations, events, "event_id", "inner", spread_by=["attendee_id"]
    )


def _record_id(table: str) -> Column:
    id_col = col(ID_COLUMNS[table])
    return (
        concat_key(":", col("event_id"), id_col) if table == "registrations" else id_col
    )


def _record_hash(table: str) -> Column:
    return xxhash64(_record_id(table), lit(TABLE_SOURCES[table]))


def _conform_feed(bookings: DataFrame, table: str) -> DataFrame:
    source = TABLE_SOURCES[table]
    return bookings.select(
        lit(source).alias("source_system"),
        _record_id(table).alias("source_record_id"),
        lit(EVENT_TYPES[source]).alias("event_type"),
        col("booker").alias("booker_name"),
        normalize_email("booker_email").alias("booker_email_norm"),
        col("created_at").alias("booked_at"),
        col("starting_at").alias("event_at"),
    )


def _with_booker(registrations: DataFrame) -> DataFrame:
    full_name = concat_key(" ", col("first_name"), col("last_name"))
    return registrations.withColumns(
        {"booker": full_name, "booker_email": col("email")}
    )


def _with_start(registrations: DataFrame, calendar: DataFrame) -> DataFrame:
    return attach_event_time(registrations, calendar).withColumn(
        "starting_at", col("starts_at")
    )


def _conform_registrations(registrations: DataFrame, calendar: DataFrame) -> DataFrame:
    return _conform_feed(
        _with_booker(_with_start(registrations, calendar)), "registrations"
    )


def _null_safe_hash(*columns: Column | str) -> Column:
    """Hash columns together with their null flags, since `xxhash64` alone ignores nulls."""
    return xxhash64(*map(isnull, columns), *columns)


def fact_fingerprints(facts: DataFrame) -> DataFrame:
    """Compute fact fingerprints that match `Feeds.fingerprints` for their source rows."""
    entry_hash = _null_safe_hash("booker_name", "booker_email_norm", "booked_at")
    record_hash = xxhash64("source_record_id", "source_system")
    return facts.select(
        record_hash.alias("record"),
        _null_safe_hash(entry_hash, "event_at").alias("version"),
    )


def registered_event_id() -> Column:
    """Extract the event id from a registration fact, or null for facts from other feeds."""
    event_id = substring_index("source_record_id", ":", 1).try_cast("bigint")
    return when(col("source_system") == EVENTS, event_id)


@dataclass(frozen=True)
class Feeds:
    """Source tables for one or more feeds. Registrations require the calendar for event times."""

    bookings: DataFrame | None = None
    expert_bookings: DataFrame | None = None
    registrations: DataFrame | None = None
    calendar: DataFrame | None = None

    @property
    def sources(self) -> list[str]:
        """The `source_system` values of the feeds that are present."""
        tables = {
            ADVISING: self.bookings,
            EXPERTS: self.expert_bookings,
            EVENTS: self.registrations,
        }
        return [source for source, df in tables.items() if df is not None]

    def candidates(self) -> DataFrame:
        """Conform and union all feed rows, whether or not the session took place."""
        dfs = []
        if self.bookings is not None:
            dfs.append(_conform_feed(self.bookings, "bookings"))
        if self.expert_bookings is not None:
            dfs.append(_conform_feed(self.expert_bookings, "expert_bookings"))
        if self.registrations is not None:
            dfs.append(_conform_registrations(self.registrations, self.calendar))
        return union_all(dfs)

    def rejected(self) -> DataFrame:
        """Return candidates with a null record id. File statistics avoid a full scan."""
        null_id_tables = {
            name: df.filter(isnull(ID_COLUMNS[name])) for name, df in self._tables()
        }
        return (
            replace(self, **null_id_tables)
            .candidates()
            .withColumn(REASON, lit("missing record id"))
        )

    def addresses(self) -> DataFrame:
        """Return `booker_email_norm` for every feed row, reading only the email column."""
        return union_all(
            df.select(normalize_email(EMAIL_COLUMNS[name]).alias("booker_email_norm"))
            for name, df in self._tables()
        )

    def fingerprints(self) -> DataFrame:
        """Compute each candidate's `record` and `version` hashes without shuffling text columns."""
        entry_hash = _null_safe_hash(
            "booker", normalize_email("booker_email"), "created_at"
        )
        version_hash = _null_safe_hash("entry", "starting_at").alias("version")
        dfs = []
        for name, df in self._tables():
            if name == "registrations":
                hashed = _with_start(
                    _with_booker(df).withColumn("entry", entry_hash), self.calendar
                )
            else:
                hashed = df.withColumn("entry", entry_hash)
            dfs.append(hashed.select(_record_hash(name).alias("record"), version_hash))
        return union_all(dfs)

    def sifted(self, filter_fn: Callable[[DataFrame, Column], DataFrame]) -> Feeds:
        """Filter each feed with `filter_fn`, passing it a hash of the record id and source."""
        filtered = {
            name: filter_fn(df, _record_hash(name)) for name, df in self._tables()
        }
        return replace(self, **filtered)

    def split_repeated(self) -> tuple[Feeds, Feeds]:
        """Split rows into guaranteed-unique records and possible duplicates, shuffling only hashes.

        Most records have a single version and can skip deduplication.
        """
        hashes = union_all(
            df.select(_record_hash(name).alias("record")) for name, df in self._tables()
        )
        duplicate_filter = BloomFilter(
            hashes.groupBy("record").count().filter("count > 1").select("record")
        )
        return self.sifted(duplicate_filter.others), self.sifted(
            duplicate_filter.passing
        )

    def _tables(self) -> list[tuple[str, DataFrame]]:
        return [
            (name, df) for name in ID_COLUMNS if (df := getattr(self, name)) is not None
        ]


def open_feeds(
    raw: RawTables,
    load_expert_bookings: Callable[[], DataFrame],
    sources: Collection[str] = SOURCES,
) -> Feeds:
    """Load the feeds for the given source systems. Tables for other sources need not exist.

    Args:
        load_expert_bookings: Loads the expert bookings, which are a mart table, not a raw table.
    """
    if not sources or not set(sources) <= set(SOURCES):
        raise ValueError(f"sources must be one or more of {SOURCES}, not {sources}")
    return Feeds(
        bookings=raw["bookings"] if ADVISING in sources else None,
        expert_bookings=load_expert_bookings() if EXPERTS in sources else None,
        registrations=raw["registrations"] if EVENTS in sources else None,
        calendar=raw["calendar"] if EVENTS in sources else None,
    )
