-- Members by month of their first event, and how many took each further step in time.
-- uses: member_facts
WITH past AS (
    SELECT student_id, source_system, event_at FROM member_facts WHERE is_past
), first_steps AS (
    SELECT student_id AS member, min(event_at) AS first_at
    FROM past
    WHERE source_system = 'eventbrite'
    GROUP BY ALL
), second_steps AS (
    SELECT *, (
        SELECT min(event_at) FROM past
        WHERE student_id = member AND source_system = 'oncehub'
            AND event_at > first_at AND event_at <= first_at + INTERVAL 720 HOUR
    ) AS second_at
    FROM first_steps
), third_steps AS (
    SELECT *, (
        SELECT min(event_at) FROM past
        WHERE student_id = member AND source_system = 'airtable'
            AND event_at > second_at AND event_at <= second_at + INTERVAL 720 HOUR
    ) AS third_at
    FROM second_steps
)
SELECT
    date_trunc('month', first_at)::TIMESTAMP AS month,
    count(*) AS registered, count(second_at) AS booked, count(third_at) AS met_expert
FROM third_steps
GROUP BY ALL
