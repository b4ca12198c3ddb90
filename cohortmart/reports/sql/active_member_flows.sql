-- First-time, retained, returned and lapsed members per month.
-- uses: member_facts
WITH standing AS (
    SELECT
        reported,
        bool_or(month = reported) AS now,
        bool_or(month = reported - INTERVAL 1 MONTH) AS just_before,
        bool_or(month < reported) AS ever_before
    FROM generate_series(
        TIMESTAMP '2025-09-01 00:00:00', TIMESTAMP '2026-06-01 00:00:00', INTERVAL 1 MONTH
    ) AS months (reported)
    LEFT JOIN (SELECT * FROM member_facts WHERE is_home AND is_past) ON month <= reported
    GROUP BY reported, contact_id
)
SELECT
    reported AS month,
    count(*) FILTER (now) AS active_members,
    count(*) FILTER (now AND NOT ever_before) AS first_time,
    count(*) FILTER (now AND just_before) AS retained,
    count(*) FILTER (now AND ever_before AND NOT just_before) AS returned,
    count(*) FILTER (just_before AND NOT now) AS lapsed
FROM standing
GROUP BY reported
