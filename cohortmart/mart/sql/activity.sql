-- The fact table: of all pairs of a record's version and a claim on its address, the best.
-- uses: activity_candidates, email_claims
SELECT activity_candidates.*, contact_id AS student_id
FROM activity_candidates LEFT JOIN email_claims ON booker_email_norm = email
WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_key
    ORDER BY match_rank, contact_id, event_at, booked_at, booker_email_norm, booker_name
) = 1
