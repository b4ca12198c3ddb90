-- The facts of event tickets.
-- uses: activity
SELECT * FROM activity WHERE source_system = 'eventbrite'
