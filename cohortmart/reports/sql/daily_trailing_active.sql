-- Members active in the 7 and 30 days before each day's noon.
-- uses: member_facts
SELECT
    noon::DATE AS report_date,
    count(DISTINCT contact_id) FILTER (event_at >= noon - INTERVAL 7 DAY) AS active_7d,
    count(DISTINCT contact_id) AS active_30d
FROM generate_series(
    TIMESTAMP '2025-09-01 12:00:00', TIMESTAMP '2026-06-30 12:00:00', INTERVAL 1 DAY
) AS snapshots (noon)
LEFT JOIN (SELECT * FROM member_facts WHERE is_home)
    ON event_at BETWEEN noon - INTERVAL 30 DAY AND noon
GROUP BY noon
