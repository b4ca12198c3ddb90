-- Each linked, dated fact with the member's newest roster row by its date.
-- uses: activity, enrolments
SELECT event_key, student_id, event_at, team, term_venture_stage, team_member_created AS team_since
FROM activity
LEFT JOIN enrolments ON contact_id = student_id AND team_member_created <= event_at::DATE
WHERE student_id IS NOT NULL AND event_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_key
    ORDER BY team_member_created DESC, term_sort DESC, team, term_venture_stage
) = 1
