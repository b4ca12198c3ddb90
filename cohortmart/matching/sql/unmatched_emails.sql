-- Addresses with activity but without a member.
-- uses: activity
SELECT
    booker_email_norm AS email,
    count(*) AS records,
    count(DISTINCT source_system) AS sources,
    min(event_at) AS first_event_at,
    max(event_at) AS last_event_at,
    first(booker_name ORDER BY uses DESC, booker_name) AS usual_name
FROM (
    SELECT *, count(booker_name) OVER (PARTITION BY booker_email_norm, booker_name) AS uses
    FROM activity
    WHERE student_id IS NULL AND booker_email_norm <> ''
)
GROUP BY booker_email_norm
