"""Reference SQL for loads that reuse a statement in `sql` with one input overridden."""

from cohortmart.plain_sql import load_sql

# The summary of a monthly run that skips the expert refresh.
UNREFRESHED_MART_SUMMARY_SQL = load_sql(
    "mart_summary", refreshed_expert_bookings="SELECT * FROM expert_bookings"
)
