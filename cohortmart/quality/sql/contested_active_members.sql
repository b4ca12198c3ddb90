-- Active home-school members per month, and those never seen under an address of their own.
-- uses: member_facts, member_email_lookup
SELECT
    month,
    count(DISTINCT student_id) AS active_members,
    active_members - count(DISTINCT student_id) FILTER (claimants = 1) AS contested_members
FROM member_facts JOIN member_email_lookup ON email = booker_email_norm
WHERE is_home AND in_period
GROUP BY month
