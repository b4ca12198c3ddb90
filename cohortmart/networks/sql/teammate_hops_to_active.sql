-- The nearest recently active member along chains of teammates.
-- uses: member_dim, member_facts
WITH RECURSIVE seats AS (
    SELECT DISTINCT contact_id, account_id
    FROM roster SEMI JOIN member_dim USING (contact_id)
    WHERE account_id <> ''
), reached (contact_id, hops, nearest_active) USING KEY (contact_id) AS (
    SELECT DISTINCT contact_id, 0, contact_id FROM member_facts WHERE is_recent
    UNION ALL
    SELECT mate.contact_id, min(reached.hops) + 1, min(reached.nearest_active)
    FROM reached
    JOIN seats AS own ON own.contact_id = reached.contact_id
    JOIN seats AS mate ON mate.account_id = own.account_id
    WHERE mate.contact_id NOT IN (SELECT contact_id FROM recurring.reached)
    GROUP BY mate.contact_id
)
SELECT contact_id, hops, nearest_active FROM member_dim LEFT JOIN reached USING (contact_id)
