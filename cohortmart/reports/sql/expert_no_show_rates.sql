-- Missed past meetings by vertical and location.
SELECT
    vertical,
    location_type,
    count(*) AS booking_count,
    count(*) FILTER (list_contains(notes, 'no show')) AS no_shows,
    count(*) FILTER (list_has_any(notes, ['no show', 'attended'])) - no_shows AS attended,
    no_shows / nullif(no_shows + attended, 0) AS no_show_rate
FROM (
    SELECT
        coalesce(nullif(primary_vertical_from_expert_from_slot, ''), 'unknown') AS vertical,
        coalesce(nullif(location_from_slot, ''), 'unknown') AS location_type,
        unique_id,
        list(lower(trim(no_show_tracking, ' '))) AS notes
    FROM expert_raw
    WHERE unique_id IS NOT NULL AND start_local_from_slot <= TIMESTAMP '2026-06-30 12:00:00'
    GROUP BY ALL
)
GROUP BY vertical, location_type
