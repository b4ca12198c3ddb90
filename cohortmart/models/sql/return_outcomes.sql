-- The members whose return is predicted, with what happened.
-- uses: member_term_history
SELECT contact_id, bool_or(term IN ('2026 Spring', '2026 Summer'))::INTEGER AS returned
FROM member_term_history
GROUP BY contact_id
HAVING bool_or(term = '2025 Fall')
