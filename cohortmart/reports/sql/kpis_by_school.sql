-- The KPIs of each school.
-- uses: flagged_members, member_facts
SELECT
    school,
    count(*) FILTER (is_current) AS total_ay_members,
    count(*) FILTER (is_new) AS new_members_this_ay,
    count(*) FILTER (was_recent) AS active_30d,
    count(*) FILTER (is_current AND has_matured) AS cohort_members,
    count(*) FILTER (is_current AND has_matured AND was_early) AS activated,
    ((2000 * activated + cohort_members) // nullif(2 * cohort_members, 0)) / 1000 AS activation_rate
FROM (
    SELECT
        *,
        contact_id IN (SELECT contact_id FROM member_facts WHERE is_recent) AS was_recent,
        contact_id IN (SELECT contact_id FROM member_facts WHERE is_early) AS was_early
    FROM flagged_members
)
GROUP BY school
