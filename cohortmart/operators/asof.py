"""As-of (point-in-time) join of facts to versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, last, struct

from cohortmart.operators.joins import lookup_join
from cohortmart.sources.scratch import materialize_if_needed


def join_as_of_day(
    facts: DataFrame, changes: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left-join each fact to the latest change for its key on or before the fact's date.

    The effective change is resolved once per key and day, then joined back to the facts. The rows
    sorted per key are therefore bounded by the number of dates, not the number of facts.

    Args:
        changes: At most one row per key and date. Changes with a null date are ignored.
        at: The date or timestamp column in `facts`.
        since: The effective date column in `changes`.
    """
    change_columns = [name for name in changes.columns if name != key]
    facts = materialize_if_needed(facts.withColumn("_day", col(at).cast("date")))
    fact_days = facts.select(key, "_day").distinct()
    dated_changes = changes.dropna(subset=since).select(
        key, col(since).alias("_day"), struct(*change_columns).alias("_change")
    )
    changes_first_window = Window.partitionBy(key).orderBy("_day", isnull("_change"))
    effective_changes = (
        dated_changes.unionByName(fact_days, allowMissingColumns=True)
        .withColumn(
            "_valid", last("_change", ignorenulls=True).over(changes_first_window)
        )
        .filter(isnull("_change"))
        .select(key, "_day", "_valid.*")
    )
    fact_columns = [name for name in facts.columns if name != "_day"]
    return lookup_join(facts, effective_changes, [key, "_day"]).select(
        *fact_columns, *change_columns
    )
