-- The members behind the activation KPI, with the span of their activity in their first 30 days.
-- uses: flagged_members, member_facts
SELECT contact_id, join_date, min(event_at) AS first_at, max(event_at) AS last_at
FROM flagged_members
LEFT JOIN (SELECT contact_id, event_at FROM member_facts WHERE is_early) USING (contact_id)
WHERE is_home AND is_current AND has_matured
GROUP BY ALL
