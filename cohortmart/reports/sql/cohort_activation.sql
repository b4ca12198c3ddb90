-- Per join month, current home-school members and those active in their first 30 days.
-- uses: flagged_members, member_facts
SELECT
    cohort_month,
    count(DISTINCT contact_id) AS new_members,
    count(DISTINCT contact_id) FILTER (event_at IS NOT NULL) AS activated,
    min(event_at) AS min_event_at,
    max(event_at) AS max_event_at,
    ((2000 * activated + new_members) // (2 * new_members)) / 1000 AS activation_rate
FROM flagged_members
LEFT JOIN (SELECT contact_id, event_at FROM member_facts WHERE is_early) USING (contact_id)
WHERE is_home AND is_current AND has_matured
GROUP BY cohort_month
ORDER BY cohort_month
