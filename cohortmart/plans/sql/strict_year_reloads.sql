-- The outcome of reloading four academic years, each all or nothing.
-- uses: screened_expert_rows
WITH years AS (
    SELECT
        label,
        (SELECT count(*) FROM screened_expert_rows WHERE academic_year = label) AS export_rows,
        (SELECT count(*) FROM screened_expert_rows WHERE academic_year = label AND rejected)
            AS bad_rows,
        (SELECT count(*) FROM expert_bookings WHERE academic_year = label) AS rows_before
    FROM (SELECT unnest(['2023-2024', '2024-2025', '2025-2026', '2026-2027']) AS label)
)
SELECT
    label AS academic_year, if(bad_rows > 0, 'rolled_back', 'committed') AS status,
    export_rows, bad_rows, rows_before, if(bad_rows > 0, rows_before, export_rows) AS rows_after
FROM years
