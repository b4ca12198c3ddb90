-- Current home-school members without activity in the last 30 days.
-- uses: flagged_members, member_facts, member_engagement, email_claims
SELECT
    contact_id, full_name, last_team, email, last_event_at,
    next_event_at IS NOT NULL AS has_upcoming
FROM flagged_members
JOIN member_engagement USING (contact_id)
LEFT JOIN (
    SELECT contact_id, arg_min(email, match_rank) AS email
    FROM email_claims
    WHERE email <> ''
    GROUP BY contact_id
) USING (contact_id)
WHERE is_home AND is_current
    AND contact_id NOT IN (SELECT contact_id FROM member_facts WHERE is_recent)
