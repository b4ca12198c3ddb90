-- Stored expert bookings with the export's bookings of closed years merged in by id.
-- uses: conformed_expert_bookings
WITH incoming AS (
    SELECT DISTINCT *
    FROM conformed_expert_bookings
    WHERE unique_id IS NOT NULL AND starting_at < TIMESTAMP '2025-09-01 00:00:00'
)
SELECT * FROM expert_bookings ANTI JOIN incoming USING (unique_id)
UNION ALL
SELECT * FROM incoming
