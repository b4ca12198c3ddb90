"""Definitions of a mart's stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmart.operators.validation import REASON, RejectedRowsError
from cohortmart.sources import schemas
from cohortmart.sources.scratch import create_scratch_dir
from cohortmart.sources.tables import StoredTable

REJECTION_REASON_SCHEMA = schemas.schema(reason="string")


class MartStore:
    """The tables under one root directory, with their keys and the partitioning used for reloads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.expert_raw = self.table("expert_raw", schemas.EXPERT_RAW)
        self.expert_bookings = self.table(
            "expert_bookings", schemas.EXPERT_BOOKINGS, slice_by="academic_year"
        )
        self.member_dim = self.table(
            "member_dim", schemas.MEMBER_DIM, key=("contact_id",)
        )
        self.activity = self.table(
            "activity",
            schemas.ACTIVITY,
            key=("event_key",),
            required=("source_system", "source_record_id", "event_type"),
            slice_by="source_system",
            slice_in_key="substring_index(event_key, '_', 1)",
            sort_by="event_at",
        )
        self.kpi_report = self.table(
            "kpi_report", schemas.KPI_REPORT, key=("kpi", "slice")
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> MartStore:
        """Create an empty temporary mart that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark))

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name for `spark.sql`."""
        for name, table in vars(self).items():
            if isinstance(table, StoredTable):
                table.read().createOrReplaceTempView(name)

    def table(self, name: str, schema: StructType, **options) -> StoredTable:
        """Return the named table in this mart; `options` are passed to `StoredTable`."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema, **options)

    def rejected(
        self, name: str, schema: StructType = REJECTION_REASON_SCHEMA, **options
    ) -> StoredTable:
        """Return the quarantine table for the named load. No schema is needed to read it."""
        return self.table(f"quarantine/{name}", schema.toNullable(), **options)

    def quarantine(
        self,
        name: str,
        rejected: DataFrame,
        strict: bool,
        sources: Sequence[str] | None = None,
    ) -> None:
        """Overwrite a load's quarantined rows. In strict mode, raise if any row was rejected.

        Args:
            sources: The `source_system` partitions to overwrite, if other sources may have rows.
        """
        if strict:
            if example := rejected.select(REASON).head():
                raise RejectedRowsError(name, rejected.count(), example[REASON])
            rejected = rejected.limit(0)
        if sources is None:
            self.rejected(name, rejected.schema).overwrite(rejected)
        else:
            table = self.rejected(name, rejected.schema, slice_by="source_system")
            table.replace_slices(sources, rejected)
