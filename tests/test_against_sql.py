"""Test that every deterministic query matches its reference SQL."""

from collections import defaultdict

import pytest

from cohortmart.mart import queries as mart
from cohortmart.matching import queries as matching
from cohortmart.networks import queries as networks
from cohortmart.plain_sql import load_sql
from cohortmart.plans import queries as plans
from cohortmart.plans.statements import UNREFRESHED_MART_SUMMARY_SQL
from cohortmart.quality import queries as quality
from cohortmart.reports import queries as reports
from tests.messy_tables import generate_messy_tables
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    configured,
    get_query_plan,
    run_concurrently,
    watching,
    write_tables,
)

QUERIES_WITH_SAME_NAME_SQL = [
    mart.booking_activity,
    mart.registration_activity,
    mart.member_email_lookup,
    mart.member_term_history,
    plans.expert_activity,
    plans.kpi_report,
    reports.total_members,
    reports.members_by_term,
    reports.new_members,
    reports.cumulative_members,
    reports.monthly_active_members,
    reports.trailing_active_members,
    reports.cohort_activation,
    reports.activation_details,
    reports.kpis_by_school,
    reports.daily_trailing_active,
    reports.active_member_flows,
    reports.cohort_retention,
    reports.activation_by_window,
    reports.activity_rollup,
    reports.member_engagement,
    reports.dormant_members,
    reports.source_overlap,
    reports.demographic_participation,
    reports.event_to_expert_funnel,
    reports.event_turnout,
    reports.guest_conversion,
    reports.membership_by_academic_year,
    reports.term_retention,
    reports.venture_stage_transitions,
    reports.activity_team_at_time,
    reports.team_engagement,
    reports.expert_utilization,
    reports.expert_double_bookings,
    reports.expert_no_show_rates,
    quality.feed_reconciliation,
    quality.expert_refresh_changes,
    quality.orphan_registrations,
    quality.frequent_booker_emails,
    quality.uncounted_members,
    quality.contested_active_members,
    matching.match_rank_summary,
    matching.unmatched_emails,
    matching.former_email_matches,
    matching.mistyped_email_matches,
    networks.shared_email_clusters,
    networks.teammate_hops_to_active,
]
SQL_BY_QUERY = {
    query: load_sql(query.__name__) for query in QUERIES_WITH_SAME_NAME_SQL
} | {
    mart.normalize_roster: load_sql("enrolments"),
    mart.attach_event_time: load_sql("timed_registrations"),
    mart.conform_activity: load_sql("activity_candidates"),
    mart.resolve_identity: load_sql("matched_candidates"),
    plans.load_expert_export: load_sql("loaded_expert_export"),
    plans.conform_expert_bookings: load_sql("conformed_expert_bookings"),
    plans.refresh_expert_bookings: load_sql("refreshed_expert_bookings"),
    plans.build_member_dim: load_sql("member_dim"),
    plans.build_activity: load_sql("activity"),
    plans.refresh_mart: load_sql("mart_summary"),
    plans.refresh_selected_steps: UNREFRESHED_MART_SUMMARY_SQL,
    plans.strict_expert_refresh: load_sql("strict_year_reloads"),
    plans.merge_expert_export: load_sql("merged_expert_export"),
    plans.merge_closed_year_changes: load_sql("merged_closed_years"),
    plans.consolidate_duplicate_members: load_sql("consolidated_members"),
    quality.check_roster_grain: load_sql("roster_grain_violations"),
    quality.check_activity_constraints: load_sql("activity_key_violations"),
    quality.find_load_blockers: load_sql("load_blockers"),
    quality.profile_raw_feeds: load_sql("raw_feed_profile"),
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def on_realistic_tables(spark, data_root):
    def check_query(session, query):
        assert_matches_sql(query(session, data_dir), data_dir, SQL_BY_QUERY[query])

    data_dir = str(data_root / "sf0.01")
    return run_concurrently(spark, check_query, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_messy_tables(spark, tmp_path_factory):
    def check_query(session, query):
        time_zone_config = {"spark.sql.session.timeZone": "America/Santiago"}
        with configured(session, NO_BROADCAST_CONFIG | time_zone_config):
            assert_matches_sql(query(session, data_dir), data_dir, SQL_BY_QUERY[query])
        return "".join(plans_by_session[session])

    data_dir = write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )
    plans_by_session = defaultdict(list)
    with watching(
        lambda df: plans_by_session[df.sparkSession].append(get_query_plan(df))
    ):
        return run_concurrently(spark, check_query, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    def check_query(session, query):
        result = query(session, data_dir)
        if query is quality.profile_raw_feeds:
            # The reference SQL derives columns from the data, so it lists none for empty tables.
            assert [tuple(row)[2:] for row in result.collect()] == [
                (0, 0, 0, 0, 0, 0, None)
            ] * 56
        else:
            assert_matches_sql(result, data_dir, SQL_BY_QUERY[query])

    data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return run_concurrently(spark, check_query, SQL_BY_QUERY)


@parametrize_queries
def test_matches_sql_on_realistic_tables(on_realistic_tables, query):
    on_realistic_tables[query].result()


@parametrize_queries
def test_matches_sql_on_messy_tables_without_broadcast_in_other_time_zone(
    on_messy_tables, query
):
    executed_plans = on_messy_tables[query].result()
    assert "messy" in executed_plans
    for slow_operator in ("CartesianProduct", "NestedLoop", "EvalPython"):
        assert slow_operator not in executed_plans


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()
