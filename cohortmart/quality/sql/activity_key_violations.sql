-- Repeated and missing keys among the candidates for the fact table.
-- uses: activity_candidates
SELECT
    source_system,
    coalesce(candidate.event_key, '') AS event_key,
    if(candidate.event_key IS NULL, 'null_key', 'duplicate_key') AS violation,
    count(*) AS row_count,
    count(DISTINCT (booker_name, booker_email_norm, booked_at, event_at)) AS versions
FROM activity_candidates AS candidate
GROUP BY source_system, candidate.event_key
HAVING candidate.event_key IS NULL OR count(*) > 1
