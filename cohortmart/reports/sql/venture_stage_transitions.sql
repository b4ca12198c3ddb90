-- Moves between stages from one of a member's terms to their next.
-- uses: member_term_history
WITH counted AS (
    SELECT
        coalesce(earlier.term_venture_stage, 'unknown') AS from_stage,
        coalesce(later.term_venture_stage, 'unknown') AS to_stage,
        count(*) AS moves,
        count(DISTINCT earlier.contact_id) AS members
    FROM member_term_history AS earlier
    JOIN member_term_history AS later
        ON later.contact_id = earlier.contact_id AND later.term = earlier.next_term
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_stage) AS share FROM counted
