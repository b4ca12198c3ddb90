-- Export rows with their converted values, their academic year, and a flag for each fault.
WITH repaired AS (
    SELECT *, replace(COLUMNS('^(start|end)_iso_no_tz_from_slot$'), '"T"', 'T') AS "\1_text"
    FROM expert_raw
), converted AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            COLUMNS('^(start|end)_text$'), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        ) THEN try_cast(COLUMNS('^(start|end)_text$') AS TIMESTAMP) END AS "\1_time",
        start_text IS NOT NULL AND end_text IS NOT NULL AS timed,
        year(start_local_from_slot + INTERVAL 4 MONTH) AS closing_year
    FROM repaired
)
SELECT
    *,
    (closing_year - 1) || '-' || closing_year AS academic_year,
    NOT regexp_full_match(coalesce(graduation_year, ''), '( *[+-]?\d{1,9} *)?') AS bad_year,
    timed AND start_time IS NULL AS bad_start,
    round(date_diff('second', start_time, end_time) / 60) AS minutes,
    (timed AND end_time IS NULL) OR (minutes IS NOT NULL AND try_cast(minutes AS INTEGER) IS NULL)
        AS bad_end,
    bad_year OR bad_start OR bad_end AS rejected
FROM converted
