-- Unlinked facts whose address stands in any usable roster row.
-- uses: activity, enrolments
SELECT event_key, email, contact_id, match_rank, term_sort
FROM activity
JOIN (
    SELECT contact_id, term_sort, unnest([1, 2, 3, 4]) AS match_rank, unnest([
        preferred_email_norm, sma_registration_email_norm, permanent_email_norm,
        secondary_email_norm
    ]) AS email
    FROM enrolments
) ON email = booker_email_norm
WHERE student_id IS NULL AND email <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_key ORDER BY match_rank, term_sort DESC, contact_id
) = 1
