"""Mart tables as lazy views over the raw feeds, for queries that need no persisted tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmart.functions.periods import in_time_range
from cohortmart.mart.activity import build_activity, member_activity
from cohortmart.mart.experts import replace_year
from cohortmart.mart.feeds import SOURCES, Feeds, open_feeds
from cohortmart.mart.identity import resolve_email_owners
from cohortmart.mart.members import build_member_dim
from cohortmart.settings import Settings
from cohortmart.sources.raw import RawTables
from cohortmart.sources.scratch import materialize_if_needed


@dataclass
class Mart:
    """The tables that a monthly run over `raw` would write, each built lazily on first access."""

    raw: RawTables
    settings: Settings

    @cached_property
    def expert_bookings(self) -> DataFrame:
        """Expert bookings with the current academic year reloaded."""
        stored = self.raw["expert_bookings"]
        export = self.raw["expert_raw"]
        return replace_year(stored, export, self.settings.year)

    @cached_property
    def members(self) -> DataFrame:
        """The member dimension, materialized if large because reports and linking both read it."""
        return materialize_if_needed(build_member_dim(self.raw["roster"]))

    @cached_property
    def owners(self) -> DataFrame:
        """The mapping from each known email to its member."""
        return resolve_email_owners(self.members)

    @cached_property
    def activity(self) -> DataFrame:
        """The activity fact table."""
        return build_activity(self.feeds(), self.owners)

    @cached_property
    def member_activity(self) -> DataFrame:
        """Facts linked to a member, with only the columns that most reports need."""
        return member_activity(self.feeds(), self.owners)

    def member_activity_since(self, start: datetime) -> DataFrame:
        """Return the `member_activity` rows from `start` to the as-of time.

        A booking's time is only known after deduplication. All versions of a registration share
        the event time, so registrations for out-of-range events are filtered out before linking.
        """
        time_range = start, self.settings.as_of
        calendar = materialize_if_needed(
            self.raw["calendar"].filter(in_time_range(col("starts_at"), *time_range))
        )
        linked = member_activity(replace(self.feeds(), calendar=calendar), self.owners)
        return linked.filter(in_time_range(col("event_at"), *time_range))

    def feeds(self, sources: Collection[str] = SOURCES) -> Feeds:
        """Return the feeds for the given source systems."""
        return open_feeds(self.raw, lambda: self.expert_bookings, sources)


def open_mart(spark: SparkSession, data_dir: str, settings: Settings) -> Mart:
    """Create a `Mart` over a directory of raw tables."""
    return Mart(RawTables(spark, data_dir), settings)
