-- Addresses on at least one in a thousand feed rows.
SELECT
    lower(trim(address, ' ')) AS email,
    count(*) AS approx_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (
    SELECT booker_email AS address FROM bookings
    UNION ALL SELECT email FROM registrations
    UNION ALL SELECT student_email FROM expert_raw
)
WHERE address IS NOT NULL
GROUP BY email
QUALIFY approx_rows * 1000 >= total_rows
