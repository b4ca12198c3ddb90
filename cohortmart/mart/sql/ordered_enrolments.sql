-- Enrolments numbered in the order that settles ties within a term and entry date.
-- uses: enrolments
SELECT *, row_number() OVER (
    ORDER BY team, first_name, last_name, preferred_email_norm, sma_registration_email_norm,
        permanent_email_norm, secondary_email_norm, gender, race_ethnicity, school_1, school_2,
        lab_term, term_venture_stage
) AS tie_order
FROM enrolments
