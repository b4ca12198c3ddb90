-- People whose first visit came before any membership, by its month and feed, and who later joined.
-- uses: activity, member_dim
SELECT
    date_trunc('month', event_at)::TIMESTAMP AS month, source_system,
    count(*) AS guests, count(student_id) AS joined, joined / guests AS conversion_rate,
    median(join_date - event_at::DATE)::DOUBLE AS median_days
FROM (
    SELECT student_id, event_at, source_system
    FROM activity
    WHERE event_at <= TIMESTAMP '2026-06-30 12:00:00'
        AND (student_id IS NOT NULL OR booker_email_norm <> '')
    QUALIFY row_number() OVER (
        PARTITION BY coalesce('member ' || student_id, 'guest ' || booker_email_norm)
        ORDER BY event_at, source_system
    ) = 1
)
LEFT JOIN member_dim ON contact_id = student_id
WHERE student_id IS NULL OR event_at < join_date
GROUP BY 1, 2
