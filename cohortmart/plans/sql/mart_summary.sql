-- Row counts and KPIs after a monthly run.
-- uses: refreshed_expert_bookings, member_dim, activity, kpi_report
SELECT 'expert_bookings' AS item, coalesce(academic_year, 'none') AS slice, count(*) AS total
FROM refreshed_expert_bookings
GROUP BY ALL
UNION ALL
SELECT 'member_dim', 'all', count(*) FROM member_dim
UNION ALL
SELECT 'activity', source_system, count(*) FROM activity GROUP BY ALL
UNION ALL
SELECT 'linked_activity', source_system, count(*) FROM activity WHERE student_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT kpi, slice, members FROM kpi_report
