-- Distinct home-school members active in the last 30 days.
-- uses: member_facts
SELECT count(DISTINCT contact_id) AS active_30d FROM member_facts WHERE is_home AND is_recent
