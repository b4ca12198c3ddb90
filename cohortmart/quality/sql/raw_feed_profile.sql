-- The state of every text column of the raw feeds.
WITH cells AS (
    SELECT 'roster' AS table_name, *
    FROM (SELECT * EXCLUDE (team_member_created, team_lead) FROM roster)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bookings', *
    FROM (SELECT id, booker, booker_email FROM bookings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'registrations', *
    FROM (SELECT first_name, last_name, email FROM registrations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'expert_raw', *
    FROM (
        SELECT * EXCLUDE (id, start_local_from_slot, end_local_from_slot, created, num, created_2)
        FROM expert_raw
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_rows,
    count(DISTINCT cell) AS distinct_values,
    count(DISTINCT lower(trim(cell, ' '))) AS distinct_normalized,
    max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
