-- Current home-school members by the feeds that they used this year.
-- uses: flagged_members, member_facts
SELECT
    has_booking, has_expert_booking, has_registration,
    count(*) AS members, sum(facts)::BIGINT AS records
FROM (
    SELECT
        count(*) FILTER (source_system = 'oncehub') > 0 AS has_booking,
        count(*) FILTER (source_system = 'airtable') > 0 AS has_expert_booking,
        count(*) FILTER (source_system = 'eventbrite') > 0 AS has_registration,
        count(source_system) AS facts
    FROM flagged_members
    LEFT JOIN (SELECT student_id, source_system FROM member_facts WHERE in_period)
        ON student_id = contact_id
    WHERE is_home AND is_current
    GROUP BY contact_id
)
GROUP BY ALL
