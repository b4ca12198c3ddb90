-- Bookings, minutes, reach and rank per expert and academic year.
-- uses: expert_meetings, expert_activity
WITH kept AS (
    SELECT *, year(starting_at + INTERVAL 4 MONTH) AS closing_year
    FROM expert_meetings
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY starting_at DESC, expert, duration DESC
    ) = 1
), linked AS (
    SELECT *, count(*) OVER (PARTITION BY expert, closing_year, student_id) AS times_met
    FROM kept LEFT JOIN expert_activity ON source_record_id = unique_id
)
SELECT
    expert,
    (closing_year - 1) || '-' || closing_year AS academic_year,
    count(*) AS booking_count,
    sum(greatest(duration, 0))::BIGINT AS total_minutes,
    count(DISTINCT student_id) AS members,
    count(DISTINCT student_id) FILTER (times_met > 1) AS repeat_members,
    rank() OVER (PARTITION BY closing_year ORDER BY booking_count DESC) AS year_rank
FROM linked
GROUP BY expert, closing_year
