-- The expert bookings whose attendance is predicted, with what was noted.
SELECT
    unique_id,
    max(start_local_from_slot) AS starting_at,
    CASE
        WHEN bool_or(lower(trim(no_show_tracking, ' ')) = 'no show') THEN 1
        WHEN bool_or(lower(trim(no_show_tracking, ' ')) = 'attended') THEN 0
    END AS no_show
FROM expert_raw
WHERE unique_id IS NOT NULL
GROUP BY unique_id
HAVING starting_at >= TIMESTAMP '2026-04-01 00:00:00'
