-- The fate of each feed's rows. Loaded rows are counted in the built tables themselves.
-- uses: enrolments, member_dim, refreshed_expert_bookings, activity_candidates, activity
WITH inputs (feed, input_rows, identified) AS (
    SELECT 'roster', count(*), count(contact_id) FROM roster
    UNION ALL SELECT 'oncehub', count(*), count(id) FROM bookings
    UNION ALL SELECT 'airtable', count(*), count(unique_id) FROM refreshed_expert_bookings
    UNION ALL
    SELECT 'eventbrite', count(*), count(event_id || ':' || attendee_id) FROM registrations
), usable (feed, usable_rows) AS (
    SELECT 'roster', count(*) FROM enrolments
    UNION ALL SELECT source_system, count(event_key) FROM activity_candidates GROUP BY ALL
), loaded (feed, stored_rows) AS (
    SELECT 'roster', count(*) FROM member_dim
    UNION ALL SELECT source_system, count(*) FROM activity GROUP BY ALL
)
SELECT
    feed,
    input_rows,
    input_rows - identified AS missing_id_rows,
    identified - coalesce(usable_rows, 0) AS unusable_rows,
    coalesce(usable_rows - stored_rows, 0) AS collapsed_rows,
    coalesce(stored_rows, 0) AS loaded_rows
FROM inputs LEFT JOIN usable USING (feed) LEFT JOIN loaded USING (feed)
