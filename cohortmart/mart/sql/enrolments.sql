-- Cleaned roster rows that name a member and a usable term.
SELECT
    contact_id, term_sort, team_member_created, team, first_name, last_name, COLUMNS('_norm$'),
    gender, race_ethnicity, school_1, school_2, lab_term, term_venture_stage
FROM (
    SELECT
        contact_id, lab_term, team, team_member_created,
        nullif(COLUMNS(['first_name', 'last_name', 'gender', 'race_ethnicity']), ''),
        nullif(term_venture_stage, '') AS term_venture_stage,
        nullif(COLUMNS('school_affiliation_(\d)'), '') AS "school_\1",
        lower(trim(nullif(COLUMNS('(.*_email)'), ''), ' ')) AS "\1_norm",
        10 * try_cast(regexp_extract(lab_term, '^([0-9]{1,4}) ', 1) AS INTEGER) + list_position(
            [contains(lower(lab_term), season) FOR season IN ['spring', 'summer', 'fall']], true
        ) AS term_sort
    FROM roster
)
WHERE contact_id IS NOT NULL AND term_sort IS NOT NULL
