-- Facts per feed and rank of the address that linked them.
-- uses: activity, member_email_lookup
WITH counted AS (
    SELECT
        source_system,
        coalesce(match_rank, 99) AS match_rank,
        count(*) AS records,
        count(DISTINCT student_id) AS members,
        count(*) FILTER (tied_members > 1) AS tied_records
    FROM activity LEFT JOIN member_email_lookup ON booker_email_norm = email
    GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY source_system) AS share FROM counted
