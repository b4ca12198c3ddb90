-- Stored expert bookings with the current year taken from the export.
-- uses: conformed_expert_bookings
SELECT * FROM expert_bookings WHERE academic_year IS DISTINCT FROM '2025-2026'
UNION ALL
SELECT * FROM conformed_expert_bookings WHERE academic_year = '2025-2026'
