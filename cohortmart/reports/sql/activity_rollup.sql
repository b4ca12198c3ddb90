-- Past records and distinct members by year, month and feed, with subtotals.
-- uses: activity
SELECT
    coalesce((closing_year - 1) || '-' || closing_year, 'all') AS academic_year,
    coalesce(month, 'all') AS event_month,
    coalesce(feed, 'all') AS source_system,
    count(*) AS records,
    count(student_id) AS linked_records,
    count(DISTINCT student_id) AS members
FROM (
    SELECT
        year(event_at + INTERVAL 4 MONTH) AS closing_year, strftime(event_at, '%Y-%m') AS month,
        source_system AS feed, student_id
    FROM activity
    WHERE event_at <= TIMESTAMP '2026-06-30 12:00:00'
)
GROUP BY ROLLUP (closing_year, month), ROLLUP (feed)
HAVING count(*) > 0
