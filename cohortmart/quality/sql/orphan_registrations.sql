-- Registrations for events that the calendar lacks.
-- uses: member_email_lookup
SELECT
    event_id,
    count(*) AS row_count,
    count(DISTINCT attendee_id) AS attendees,
    count(DISTINCT contact_id) AS members,
    min(created_at) AS first_created_at,
    max(created_at) AS last_created_at
FROM registrations
LEFT JOIN member_email_lookup AS known ON known.email = lower(trim(registrations.email, ' '))
WHERE event_id NOT IN (SELECT id FROM calendar)
GROUP BY event_id
