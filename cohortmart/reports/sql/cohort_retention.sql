-- The active share of each join cohort in each month since joining.
-- uses: flagged_members, member_facts
WITH grid AS (
    SELECT
        cohort_month,
        unnest(range(date_diff('month', cohort_month, DATE '2026-07-01')))::INTEGER AS months_since,
        count(*) AS cohort_members
    FROM flagged_members
    WHERE is_home AND join_date < DATE '2026-07-01'
    GROUP BY cohort_month
), visits AS (
    SELECT contact_id, cohort_month, date_diff('month', cohort_month, month) AS months_since
    FROM member_facts
    WHERE is_home AND is_past
)
SELECT
    grid.*,
    count(DISTINCT contact_id) AS active_members,
    active_members / cohort_members AS active_share
FROM grid LEFT JOIN visits USING (cohort_month, months_since)
GROUP BY grid.cohort_month, grid.months_since, cohort_members
