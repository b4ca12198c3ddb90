-- The distinct versions of expert bookings that have an id, an expert and a start.
-- uses: refreshed_expert_bookings
SELECT DISTINCT unique_id, expert, starting_at, duration
FROM refreshed_expert_bookings
WHERE unique_id IS NOT NULL AND expert IS NOT NULL AND starting_at IS NOT NULL
