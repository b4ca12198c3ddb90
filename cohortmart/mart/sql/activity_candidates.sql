-- Every row of the three feeds in the shape of a fact.
-- uses: refreshed_expert_bookings
SELECT
    feed || '_' || record_id AS event_key, feed AS source_system, record_id AS source_record_id,
    kind AS event_type, person AS booker_name, lower(trim(address, ' ')) AS booker_email_norm,
    booked_at, event_at
FROM (
    SELECT 'oncehub', 'booking', id, booker, booker_email, created_at, starting_at
    FROM bookings
    UNION ALL
    SELECT 'airtable', 'expert_booking', unique_id, booker, booker_email, created_at, starting_at
    FROM refreshed_expert_bookings
    UNION ALL
    SELECT
        'eventbrite', 'event_registration', format('{}:{}', event_id, attendee_id),
        format('{} {}', first_name, last_name), email, created_at, starts_at
    FROM registrations JOIN calendar ON event_id = id
) AS feeds (feed, kind, record_id, person, address, booked_at, event_at)
