-- Each member's past volume and their first, latest and next activity.
-- uses: member_dim, member_facts
SELECT
    contact_id,
    count(*) FILTER (is_past AND source_system = 'oncehub') AS booking_count,
    count(*) FILTER (is_past AND source_system = 'airtable') AS expert_booking_count,
    count(*) FILTER (is_past AND source_system = 'eventbrite') AS registration_count,
    count(DISTINCT month) FILTER (is_past) AS active_months,
    min(event_at) FILTER (is_past) AS first_event_at,
    max(event_at) FILTER (is_past) AS last_event_at,
    (DATE '2026-06-30' - last_event_at::DATE)::INTEGER AS days_since_last,
    min(event_at) FILTER (NOT is_past) AS next_event_at
FROM member_dim LEFT JOIN member_facts USING (contact_id)
GROUP BY contact_id
