-- Distinct active home-school members per month of the year so far.
-- uses: member_facts
SELECT month, count(DISTINCT contact_id) AS active_members
FROM member_facts
WHERE is_home AND in_period
GROUP BY ALL
ORDER BY ALL
