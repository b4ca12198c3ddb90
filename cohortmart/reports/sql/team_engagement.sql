-- This year's teams, ranked by their members' activity.
-- uses: member_facts
SELECT
    account_id,
    min(nullif(team, '')) AS team,
    count(DISTINCT contact_id) AS members,
    count(DISTINCT student_id) AS active_members,
    count(DISTINCT event_key) AS records,
    rank() OVER (ORDER BY records DESC) AS team_rank
FROM roster
LEFT JOIN (SELECT student_id, event_key FROM member_facts WHERE in_period)
    ON student_id = contact_id
WHERE lab_term IN ('2025 Fall', '2026 Spring', '2026 Summer')
    AND contact_id IS NOT NULL AND account_id <> ''
GROUP BY account_id
