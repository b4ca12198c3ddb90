-- Linked facts beside their member, with the time ranges that reports select them by.
-- uses: activity, flagged_members
SELECT
    *,
    date_trunc('month', event_at)::TIMESTAMP AS month,
    event_at <= TIMESTAMP '2026-06-30 12:00:00' AS is_past,
    is_past AND event_at >= TIMESTAMP '2025-09-01 00:00:00' AS in_period,
    is_past AND event_at >= TIMESTAMP '2026-05-31 12:00:00' AS is_recent,
    event_at >= join_date AND event_at <= join_date + 30 AS is_early
FROM activity JOIN flagged_members ON student_id = contact_id
