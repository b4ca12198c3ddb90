-- The facts of expert bookings.
-- uses: activity
SELECT * FROM activity WHERE source_system = 'airtable'
