-- Tickets, members and newcomers of every event.
-- uses: activity, registration_activity
WITH tickets AS (
    SELECT *, split_part(source_record_id, ':', 1)::BIGINT AS id, NOT EXISTS (
        SELECT 1 FROM activity AS earlier
        WHERE earlier.student_id = ticket.student_id AND earlier.event_at < ticket.event_at
    ) AS is_debut
    FROM registration_activity AS ticket
)
SELECT
    id AS event_id,
    starts_at,
    count(event_key) AS records,
    count(event_key) FILTER (student_id IS NULL) AS unlinked_records,
    count(*) FILTER (booked_at > starts_at) AS late_records,
    count(DISTINCT student_id) AS members,
    count(DISTINCT student_id) FILTER (is_debut AND starts_at IS NOT NULL) AS first_time_members
FROM calendar LEFT JOIN tickets USING (id)
GROUP BY ALL
