-- One row per member, from their earliest and their latest enrolment.
-- uses: ordered_enrolments
SELECT
    contact_id, newest.first_name, newest.last_name,
    trim(concat(newest.first_name, ' ', newest.last_name), ' ') AS full_name,
    oldest.team AS first_team, newest.team AS last_team,
    newest.preferred_email_norm, newest.sma_registration_email_norm, newest.permanent_email_norm,
    newest.secondary_email_norm, newest.gender, newest.race_ethnicity, newest.school_1,
    newest.school_2, oldest.lab_term AS first_term, newest.lab_term AS last_term,
    oldest.term_venture_stage AS first_term_venture_stage,
    newest.term_venture_stage AS last_term_venture_stage,
    oldest.team_member_created AS join_date
FROM (
    SELECT
        contact_id,
        first(entry ORDER BY term_sort, team_member_created, tie_order) AS oldest,
        first(entry ORDER BY term_sort DESC, team_member_created DESC, tie_order) AS newest
    FROM ordered_enrolments AS entry
    GROUP BY contact_id
)
