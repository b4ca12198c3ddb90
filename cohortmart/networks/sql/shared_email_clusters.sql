-- Each member with the least member that chains of shared addresses lead to.
-- uses: member_dim, email_claims
WITH RECURSIVE spokes AS (
    SELECT contact_id AS a, min(contact_id) OVER (PARTITION BY email) AS b
    FROM email_claims
    WHERE email <> ''
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached (origin, contact_id) AS (
    SELECT contact_id, contact_id FROM member_dim
    UNION
    SELECT origin, b FROM reached JOIN links ON a = contact_id WHERE b > origin
)
SELECT
    contact_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY contact_id
