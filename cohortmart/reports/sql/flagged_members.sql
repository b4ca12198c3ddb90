-- Members with the conditions that reports select them by.
-- uses: member_dim
SELECT
    *,
    starts_with(lower(school_1), 'metro ') AS is_home,
    last_term IN ('2025 Fall', '2026 Spring', '2026 Summer') AS is_current,
    is_current AND first_term IN ('2025 Fall', '2026 Spring', '2026 Summer') AS is_new,
    join_date <= DATE '2026-05-31' AS has_matured,
    date_trunc('month', join_date)::TIMESTAMP AS cohort_month,
    coalesce(lower(school_1), 'unknown') AS school
FROM member_dim
