-- The values that would fail a strict monthly run.
-- uses: screened_expert_rows
WITH exported AS (
    SELECT * FROM screened_expert_rows WHERE academic_year = '2025-2026'
), faults (table_name, column_name, bad_value) AS (
    SELECT 'roster', 'lab_term', lab_term FROM roster
    WHERE regexp_matches(lower(lab_term), 'spring|summer|fall')
        AND NOT regexp_matches(lab_term, '^[0-9]{1,4} ')
    UNION ALL
    SELECT 'expert_raw', 'graduation_year', graduation_year FROM exported WHERE bad_year
    UNION ALL
    SELECT 'expert_raw', 'start_iso_no_tz_from_slot', start_iso_no_tz_from_slot FROM exported
    WHERE bad_start
    UNION ALL
    SELECT 'expert_raw', 'end_iso_no_tz_from_slot', end_iso_no_tz_from_slot FROM exported
    WHERE bad_end
    UNION ALL
    SELECT 'expert_raw', 'unique_id', '(null)' FROM exported WHERE unique_id IS NULL
    UNION ALL
    SELECT 'expert_bookings', 'unique_id', '(null)' FROM expert_bookings
    WHERE unique_id IS NULL AND academic_year IS DISTINCT FROM '2025-2026'
)
SELECT *, count(*) AS row_count FROM faults GROUP BY ALL
