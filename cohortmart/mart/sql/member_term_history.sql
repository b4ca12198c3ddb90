-- One row per member and term.
-- uses: ordered_enrolments
WITH terms AS (
    SELECT
        contact_id, term_sort,
        (term_sort // 10) || ' ' || ['Spring', 'Summer', 'Fall'][term_sort % 10] AS term,
        ((term_sort - 3) // 10) || '-' || ((term_sort + 7) // 10) AS academic_year,
        team, term_venture_stage, school_1,
        count(*) OVER (PARTITION BY contact_id, term_sort) AS roster_rows
    FROM ordered_enrolments
    QUALIFY row_number() OVER (
        PARTITION BY contact_id, term_sort ORDER BY team_member_created DESC, tie_order
    ) = 1
)
SELECT *, (row_number() OVER own)::INTEGER AS term_number, lead(term) OVER own AS next_term
FROM terms
WINDOW own AS (PARTITION BY contact_id ORDER BY term_sort)
