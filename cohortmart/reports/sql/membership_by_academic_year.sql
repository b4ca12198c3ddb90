-- Membership totals of every academic year.
-- uses: member_term_history
WITH member_years AS (
    SELECT
        academic_year,
        last(school_1 ORDER BY term_sort) AS school_1,
        academic_year = min(academic_year) OVER (PARTITION BY contact_id) AS is_new
    FROM member_term_history
    GROUP BY contact_id, academic_year
)
SELECT
    academic_year,
    count(*) AS members,
    count(*) FILTER (starts_with(lower(school_1), 'metro ')) AS home_members,
    count(*) FILTER (is_new) AS new_members,
    members - new_members AS returning_members,
    (sum(new_members) OVER (ORDER BY academic_year))::BIGINT AS members_to_date
FROM member_years
GROUP BY academic_year
