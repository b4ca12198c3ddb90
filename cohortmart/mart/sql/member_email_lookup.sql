-- One member per address, with the number of rival claims.
-- uses: email_claims
SELECT
    email,
    min(contact_id) FILTER (match_rank = best) AS contact_id,
    best AS match_rank,
    count(*) FILTER (match_rank = best) AS tied_members,
    count(DISTINCT contact_id) AS claimants
FROM (SELECT *, min(match_rank) OVER (PARTITION BY email) AS best FROM email_claims)
GROUP BY email, best
