-- Current home-school members by latest term.
-- uses: flagged_members
SELECT last_term, count(*) AS members
FROM flagged_members
WHERE is_home AND is_current
GROUP BY ALL
ORDER BY ALL
