-- Every address that a member lists, once for each rank at which they list it.
-- uses: member_dim
SELECT *
FROM (
    SELECT
        unnest([
            preferred_email_norm, sma_registration_email_norm, permanent_email_norm,
            secondary_email_norm
        ]) AS email,
        contact_id,
        unnest([1, 2, 3, 4]) AS match_rank
    FROM member_dim
)
WHERE email IS NOT NULL
