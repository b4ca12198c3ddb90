-- The facts of advising bookings.
-- uses: activity
SELECT * FROM activity WHERE source_system = 'oncehub'
