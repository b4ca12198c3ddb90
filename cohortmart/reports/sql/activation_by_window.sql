-- Activation of each join cohort within five windows.
-- uses: flagged_members, activity
WITH windows AS (
    SELECT *, unnest([7, 14, 30, 60, 90]) AS window_days FROM flagged_members WHERE is_home
), waits AS (
    SELECT cohort_month, window_days, min(event_at::DATE - join_date) AS wait
    FROM windows
    LEFT JOIN activity
        ON student_id = contact_id AND event_at >= join_date AND event_at <= join_date + window_days
    WHERE join_date + window_days <= DATE '2026-06-30'
    GROUP BY contact_id, cohort_month, window_days
)
SELECT
    cohort_month, window_days, count(*) AS members, count(wait) AS activated,
    ((2000 * activated + members) // (2 * members)) / 1000 AS activation_rate,
    median(wait)::DOUBLE AS median_days
FROM waits
GROUP BY cohort_month, window_days
