-- The seven KPIs in one long table.
-- uses: total_members, members_by_term, new_members, cumulative_members
-- uses: monthly_active_members, trailing_active_members, cohort_activation
SELECT 'total_members' AS kpi, 'all' AS slice, total_ay_members AS members FROM total_members
UNION ALL
SELECT 'members_by_term', last_term, members FROM members_by_term
UNION ALL
SELECT 'new_members', 'all', new_members_this_ay FROM new_members
UNION ALL
SELECT 'monthly_active_members', strftime(month, '%Y-%m'), active_members
FROM monthly_active_members
UNION ALL
SELECT 'trailing_active_members', 'all', active_30d FROM trailing_active_members
UNION ALL BY NAME
SELECT 'cumulative_members' AS kpi, last_term AS slice, members, cumulative_members
FROM cumulative_members
UNION ALL BY NAME
SELECT
    'cohort_activation' AS kpi, strftime(cohort_month, '%Y-%m') AS slice, new_members AS members,
    activated, min_event_at, max_event_at, activation_rate
FROM cohort_activation
