-- Active current members for every combination of school, gender and ethnicity.
-- uses: flagged_members, member_facts
SELECT
    grouping(s, g, r)::INTEGER AS totalled,
    coalesce(s, 'all') AS school,
    coalesce(g, 'all') AS gender,
    coalesce(r, 'all') AS race_ethnicity,
    count(*) AS members,
    count(*) FILTER (active) AS active_members,
    active_members / members AS active_share
FROM (
    SELECT
        school AS s, coalesce(gender, 'unknown') AS g, coalesce(race_ethnicity, 'unknown') AS r,
        contact_id IN (SELECT contact_id FROM member_facts WHERE in_period) AS active
    FROM flagged_members
    WHERE is_current
)
GROUP BY CUBE (s, g, r)
HAVING count(*) > 0
