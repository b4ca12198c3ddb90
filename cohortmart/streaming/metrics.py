"""Streaming counts and member status. Each job persists its output and state in tables.

A late version of a record can change or retract an earlier version's contribution. Counts are
therefore updated incrementally, by the delta between a record's old and new top-ranked versions.
Tables are sorted by time, and each micro-batch reads only the months it affects.

Members, calendar and settings are fixed for the lifetime of a job's checkpoint and tables. As in
the reports, activity after `settings.as_of` is excluded, so set it to the end of the target period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from cohortmart.functions.periods import truncate_to_month, shift_days, in_time_range
from cohortmart.mart.activity import MATCH_ORDER, event_key, match_candidates
from cohortmart.mart.feeds import ADVISING, Feeds, attach_event_time
from cohortmart.mart.identity import resolve_email_owners, match_bookings_to_members
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.spells import with_session_start
from cohortmart.plans.store import MartStore
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.schemas import schema
from cohortmart.sources.scratch import materialize, temporary
from cohortmart.sources.tables import DAY_COLUMN, CommitMarker, StoredTable
from cohortmart.streaming.months import build_month_predicate, with_historical_months
from cohortmart.streaming.sinks import (
    contest,
    for_each_batch,
    net_change,
    publish_counts,
    with_new_count,
)


def monthly_active_table(store: MartStore) -> StoredTable:
    """Return the output table of `stream_monthly_active_members`."""
    table_schema = schema(month="timestamp_ntz", active_members="bigint")
    return store.table("live/monthly_active", table_schema, key=("month",))


def activation_table(store: MartStore) -> StoredTable:
    """Return the output table of `stream_member_activation`."""
    table_schema = schema(
        contact_id="string",
        join_date="date",
        activated_at="timestamp_ntz",
        source_system="string",
    )
    return store.table(
        "live/activation", table_schema, key=("contact_id",), sort_by="join_date"
    )


def spell_table(store: MartStore) -> StoredTable:
    """Return the output table of `stream_active_spells`."""
    table_schema = schema(
        contact_id="string",
        first_event_at="timestamp_ntz",
        last_event_at="timestamp_ntz",
        booking_count="bigint",
    )
    key = "contact_id", "first_event_at"
    return store.table("live/spells", table_schema, key=key, sort_by="last_event_at")


def signup_table(store: MartStore) -> StoredTable:
    """Return the output table of `stream_event_signups`."""
    table_schema = schema(
        event_id="bigint",
        signup_date="date",
        starts_at="timestamp_ntz",
        signups="bigint",
    )
    key = "event_id", "signup_date"
    return store.table("live/signups", table_schema, key=key, sort_by="starts_at")


def _union_feeds(bookings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Union both feeds into a single stream so they share a checkpoint."""
    return bookings.select(struct("*").alias("booking")).unionByName(
        registrations.select(struct("*").alias("ticket")), allowMissingColumns=True
    )


def _link_batch_to_members(
    batch_df: DataFrame, calendar: DataFrame, email_owners: DataFrame
) -> DataFrame:
    """Inner-join the activity candidates in a `_union_feeds` micro-batch to members by email."""
    # Filtering on a nested field lets Parquet skip the other feed's files; a whole struct does not.
    feeds = Feeds(
        bookings=batch_df.filter(isnotnull("booking.booker_email")).select("booking.*"),
        registrations=batch_df.filter(isnotnull("ticket.email")).select("ticket.*"),
        calendar=calendar,
    )
    return match_candidates(
        feeds.candidates(), email_owners, "inner", feeds.addresses()
    )


def _events_in_period(calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return all calendar rows for events starting in the period. Only their tickets can count."""
    in_period_df = calendar.filter(
        in_time_range(col("starts_at"), settings.period_start, settings.as_of)
    )
    return calendar.join(in_period_df, "id", "left_semi")


def stream_monthly_active_members(
    bookings: DataFrame,
    registrations: DataFrame,
    calendar: DataFrame,
    members: DataFrame,
    static_activity: DataFrame,
    store: MartStore,
    checkpoint: str,
    settings: Settings,
) -> DataStreamWriter:
    """Maintain exact monthly counts of active home-school members in `monthly_active_table`.

    State tables hold each record's best member match and each member's record count per month. A
    member is active in a month while that count is above zero. All versions of a ticket share the
    event's start time, so tickets for events outside the period are never linked.

    Args:
        static_activity: Activity facts from non-streaming feeds, counted once on the first run.
    """
    email_owners = materialize(resolve_email_owners(members, "school_1"))
    events = materialize(_events_in_period(calendar, settings))
    link_schema = schema(
        event_key="string",
        match_rank="int",
        contact_id="string",
        event_at="timestamp_ntz",
        school_1="string",
    )
    links = store.table(
        "live/monthly_active_links", link_schema, key=("event_key",), sort_by="event_at"
    )
    count_schema = schema(month="timestamp_ntz", contact_id="string", records="bigint")
    record_counts = store.table(
        "live/monthly_active_presences",
        count_schema,
        key=("month", "contact_id"),
        sort_by="month",
    )
    totals = monthly_active_table(store)

    def select_member_months(df: DataFrame) -> DataFrame:
        return df.filter(scope.is_home(settings) & scope.in_period(settings)).select(
            truncate_to_month(col("event_at")).alias("month"), "contact_id"
        )

    def update_counts(
        added_df: DataFrame, retracted_df: DataFrame, marker: CommitMarker
    ) -> None:
        if record_counts.has(marker):
            return
        with (
            temporary(
                net_change(
                    select_member_months(added_df), select_member_months(retracted_df)
                )
            ) as deltas,
            temporary(
                with_new_count(record_counts, deltas, "records")
            ) as updated_counts,
        ):
            newly_active = updated_counts.filter(
                col("records") == col("change")
            ).select("month")
            newly_inactive = updated_counts.filter(col("records") == 0).select("month")
            updated_totals = with_new_count(
                totals, net_change(newly_active, newly_inactive), "active_members"
            )
            publish_counts(totals, updated_totals, "active_members", marker)
            publish_counts(record_counts, updated_counts, "records", marker)

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        with temporary(batch_df) as df:
            if links.has(marker):
                return
            linked_df = _link_batch_to_members(df, events, email_owners).withColumn(
                "event_key", event_key()
            )
            incoming_df = linked_df.filter(isnotnull("event_key"))
            # This predicate keeps every booking stream row and lets Parquet skip the ticket data.
            booking_times = df.filter(isnull("ticket.event_id")).select(
                "booking.starting_at"
            )
            with (
                contest(
                    links, incoming_df, [*MATCH_ORDER, "event_at"], booking_times
                ) as (old_links, best_links),
                temporary(best_links) as new_links,
            ):
                update_counts(new_links, old_links, marker)
                links.upsert(new_links, marker)

    if not record_counts.exists():
        schools = members.select("contact_id", "school_1")
        static_df = lookup_join(
            scope.get_dated_member_activity(static_activity),
            schools,
            "contact_id",
            "inner",
        )
        update_counts(
            static_df, static_df.limit(0), CommitMarker("other activity", "counted")
        )
    feeds = _union_feeds(with_historical_months(bookings), registrations)
    return for_each_batch(feeds, checkpoint, process_batch).outputMode("update")


def stream_member_activation(
    bookings: DataFrame,
    registrations: DataFrame,
    calendar: DataFrame,
    members: DataFrame,
    store: MartStore,
    checkpoint: str,
    settings: Settings,
) -> DataStreamWriter:
    """Maintain each member's earliest activity within the activation window in `activation_table`.

    Every version of a record counts, even if future-dated, so an activation is never retracted.
    When timestamps tie, bookings take precedence over registrations.
    """
    email_owners = materialize(resolve_email_owners(members, "join_date"))
    activations = activation_table(store)
    in_window = scope.is_in_activation_window("event_at", settings.window_days)
    order_by = ["activated_at", col("source_system") != ADVISING]

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        if activations.has(marker):
            return
        linked_df = _link_batch_to_members(batch_df, calendar, email_owners)
        incoming_df = linked_df.filter(in_window).withColumnRenamed(
            "event_at", "activated_at"
        )
        with contest(activations, incoming_df, order_by) as (_, earliest_df):
            activations.upsert(earliest_df, marker)

    return for_each_batch(
        _union_feeds(bookings, registrations), checkpoint, process_batch
    )


def stream_active_spells(
    bookings: DataFrame,
    members: DataFrame,
    store: MartStore,
    checkpoint: str,
    settings: Settings,
) -> DataStreamWriter:
    """Sessionize each member's bookings into `spell_table`, with a maximum gap of `window_days`.

    A late booking can extend a session or merge two, so sessions within that gap of a member's new
    bookings are rebuilt from the stored booking times. Every version of a booking counts.
    """
    email_owners = materialize(resolve_email_owners(members))
    visit_schema = schema(contact_id="string", id="string", event_at="timestamp_ntz")
    visits = store.table("live/spell_visits", visit_schema, sort_by="event_at")
    sessions = spell_table(store)
    session_start = col("first_event_at")
    session_end = col("last_event_at")
    lower_bound = shift_days(F.min("event_at"), -settings.window_days)
    upper_bound = shift_days(F.max("event_at"), settings.window_days)

    def sessionize(visits_df: DataFrame) -> DataFrame:
        member_col, start_col = sessions.key
        return (
            with_session_start(
                visits_df, start_col, member_col, "event_at", settings.window_days
            )
            .groupBy(member_col, start_col)
            .agg(
                F.max("event_at").alias("last_event_at"),
                count_distinct("id").alias("booking_count"),
            )
        )

    def read_affected_sessions(incoming_df: DataFrame) -> DataFrame:
        bounds = incoming_df.groupBy("contact_id").agg(
            lower_bound.alias("opens"), upper_bound.alias("closes")
        )
        (cutoff,) = incoming_df.agg(lower_bound.cast("string")).first()
        candidates = sessions.read_matching(
            bounds, col(DAY_COLUMN) >= lit(cutoff).cast("date")
        )
        overlaps = (session_end >= col("opens")) & (session_start <= col("closes"))
        return (
            candidates.join(bounds, "contact_id")
            .filter(overlaps)
            .select(sessions.schema.names)
        )

    def read_session_visits(sessions_df: DataFrame) -> DataFrame:
        bound_exprs = F.min(session_start).alias("since"), F.max(session_end).alias(
            "till"
        )
        bounds = sessions_df.groupBy("contact_id").agg(*bound_exprs)
        months = sequence(
            truncate_to_month(session_start),
            session_end,
            make_ym_interval(months=lit(1)),
        )
        month_filter = build_month_predicate(
            sessions_df.select(explode(months).alias("event_at")), "event_at"
        )
        member_visits = lookup_join(
            visits.read_days(month_filter), bounds, "contact_id", "inner"
        )
        return member_visits.filter("event_at BETWEEN since AND till").select(
            visit_schema.names
        )

    def rebuild_sessions(incoming_df: DataFrame, marker: CommitMarker) -> None:
        with (
            temporary(read_affected_sessions(incoming_df)) as old_df,
            temporary(
                read_session_visits(old_df).unionByName(incoming_df)
            ) as visits_df,
            temporary(sessionize(visits_df)) as new_df,
        ):
            sessions.upsert(
                new_df,
                marker,
                remove=old_df.join(new_df, list(sessions.key), "left_anti"),
            )

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        if visits.has(marker):
            return
        with temporary(
            match_bookings_to_members(
                batch_df, email_owners, "id", "event_at"
            ).distinct()
        ) as incoming_df:
            if not sessions.has(marker):
                rebuild_sessions(incoming_df, marker)
            visits.append(incoming_df, marker)

    past_bookings = bookings.withColumnRenamed("starting_at", "event_at").filter(
        scope.is_past(settings)
    )
    return for_each_batch(past_bookings, checkpoint, process_batch)


def stream_event_signups(
    registrations: DataFrame, calendar: DataFrame, store: MartStore, checkpoint: str
) -> DataStreamWriter:
    """Maintain daily sign-up counts per calendar event in `signup_table`, deduplicated by ticket.

    A ticket counts on its earliest sign-up date and is reassigned if an earlier version arrives.
    """
    ticket_schema = schema(
        event_id="bigint",
        attendee_id="bigint",
        signup_date="date",
        starts_at="timestamp_ntz",
    )
    key = "event_id", "attendee_id"
    tickets = store.table(
        "live/signup_tickets", ticket_schema, key=key, sort_by="starts_at"
    )
    totals = signup_table(store)

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        if tickets.has(marker):
            return
        incoming_df = attach_event_time(batch_df, calendar)
        with contest(tickets, incoming_df, ["signup_date"]) as (old_df, new_df):
            deltas = net_change(new_df.drop("attendee_id"), old_df.drop("attendee_id"))
            publish_counts(
                totals, with_new_count(totals, deltas, "signups"), "signups", marker
            )
            tickets.upsert(new_df, marker)

    signups = registrations.withColumn("signup_date", col("created_at").cast("date"))
    return for_each_batch(
        signups.dropna(subset=[*tickets.key, "signup_date"]), checkpoint, process_batch
    )
