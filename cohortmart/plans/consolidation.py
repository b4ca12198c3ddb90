"""Merge duplicate contact records so that the KPIs count each person once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull

from cohortmart.mart.members import build_member_dim
from cohortmart.networks.connections import shared_email_clusters
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.validation import ConstraintError, enforce_constraints
from cohortmart.plans.merges import find_orphan_member_ids
from cohortmart.plans.store import MartStore
from cohortmart.sources.schemas import schema
from cohortmart.sources.scratch import materialize_if_needed, temporary
from cohortmart.sources.tables import StoredTable

SURVIVOR_SCHEMA = schema(
    contact_id="string", survivor_id="string", contact_records="bigint"
)


def survivor_table(store: MartStore) -> StoredTable:
    """Return the table mapping each original member to a survivor id and its record count."""
    return store.table("member_survivors", SURVIVOR_SCHEMA, key=("contact_id",))


def consolidate_duplicate_members(store: MartStore, roster: DataFrame) -> None:
    """Deduplicate members in the stored dimension and facts, keeping each person's smallest id.

    Records belong to the same person if their names match case-insensitively and they are connected
    by shared emails. The dimension is rebuilt from the person's roster rows. Facts have their ids
    remapped but are not rematched. The job is idempotent and only publishes if all checks pass.
    """
    clusters = shared_email_clusters(
        materialize_if_needed(build_member_dim(roster)), same_name=True
    )
    with temporary(clusters.toDF(*SURVIVOR_SCHEMA.names)) as survivors:
        duplicates = survivors.filter("contact_id != survivor_id").drop(
            "contact_records"
        )

        def remap_ids(df: DataFrame, id_col: str) -> DataFrame:
            joined = lookup_join(
                df, id_mapping.withColumnRenamed("contact_id", id_col), id_col
            )
            return joined.withColumn(id_col, coalesce("survivor_id", id_col)).drop(
                "survivor_id"
            )

        with (
            temporary(duplicates) as id_mapping,
            temporary(build_member_dim(remap_ids(roster, "contact_id"))) as members,
        ):
            facts = remap_ids(store.activity.read(), "student_id")
            enforce_constraints(
                members, store.member_dim.key, (), store.member_dim.path
            )
            if orphan := find_orphan_member_ids(facts, members).head():
                raise ConstraintError(
                    f"activity is linked to {orphan[0]}, who is not a member"
                )
            # Survivors exist in the old dimension too, so referential integrity holds between writes.
            store.activity.overwrite(facts)
            store.member_dim.overwrite(members)
            survivor_table(store).overwrite(survivors)


def consolidated_members(store: MartStore) -> DataFrame:
    """Return each original member with the surviving record's stored history and fact count."""
    contact_id = col("student_id").alias("contact_id")
    fact_counts = store.activity.read().groupBy(contact_id).count()
    members = store.member_dim.read().join(fact_counts, "contact_id", "left")
    members = members.withColumnRenamed("contact_id", "survivor_id")
    return lookup_join(survivor_table(store).read(), members, "survivor_id").select(
        *SURVIVOR_SCHEMA.names,
        "first_term",
        "last_term",
        "join_date",
        "school_1",
        zeroifnull("count").alias("activity_records"),
    )
