-- Pairs of addresses that agree before and after one place, where at least one has a character.
-- uses: unmatched_emails, member_email_lookup
WITH addresses AS (
    SELECT email FROM unmatched_emails UNION SELECT email FROM member_email_lookup WHERE email <> ''
), cuts AS (
    SELECT email, left(email, place) AS head, unnest([
        substr(email, place + 1), substr(email, place + 2)
    ]) AS tail
    FROM (SELECT email, unnest(range(length(email) + 1)) AS place FROM addresses)
)
SELECT DISTINCT typed.email, listed.email AS member_email, contact_id, records
FROM (SELECT * FROM unmatched_emails JOIN cuts USING (email)) AS typed
JOIN (SELECT * FROM member_email_lookup JOIN cuts USING (email)) AS listed USING (head, tail)
