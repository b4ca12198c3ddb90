-- Bookings of the current year whose stored and fresh versions differ.
-- uses: conformed_expert_bookings
WITH sides AS (
    SELECT
        side, unique_id, count(*) AS row_count, min(starting_at) AS earliest,
        list_sort(list(DISTINCT (booker_email, expert, starting_at, duration, location_type)))
            AS versions
    FROM (
        SELECT 'stored' AS side, * FROM expert_bookings
        UNION ALL
        SELECT 'fresh', * FROM conformed_expert_bookings
    )
    WHERE academic_year = '2025-2026' AND unique_id IS NOT NULL
    GROUP BY side, unique_id
)
SELECT
    unique_id,
    CASE WHEN old.side IS NULL THEN 'added' WHEN new.side IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    coalesce(old.row_count, 0) AS stored_rows,
    coalesce(new.row_count, 0) AS fresh_rows,
    old.earliest AS stored_start,
    new.earliest AS fresh_start
FROM (SELECT * FROM sides WHERE side = 'stored') AS old
FULL JOIN (SELECT * FROM sides WHERE side = 'fresh') AS new USING (unique_id)
WHERE old.versions IS DISTINCT FROM new.versions
