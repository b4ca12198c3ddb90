-- The members whose activation is predicted, with what happened.
-- uses: member_dim, member_facts
SELECT
    contact_id, join_date,
    (contact_id IN (SELECT contact_id FROM member_facts WHERE is_early))::INTEGER AS activated
FROM member_dim
WHERE join_date BETWEEN DATE '2025-09-01' AND DATE '2026-05-31'
