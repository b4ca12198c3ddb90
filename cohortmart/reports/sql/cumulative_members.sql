-- Members by latest term, with a running total.
-- uses: members_by_term
SELECT *, (
    SELECT sum(earlier.members)::BIGINT
    FROM members_by_term AS earlier
    WHERE earlier.last_term <= this.last_term
) AS cumulative_members
FROM members_by_term AS this
ORDER BY ALL
