-- Meetings that overlap other bookings of their expert, found by trying every pair.
-- uses: expert_meetings
WITH timed AS (
    SELECT *, starting_at + to_minutes(duration) AS ending_at
    FROM expert_meetings
    WHERE duration > 0
)
SELECT
    this.unique_id, this.expert, this.starting_at, this.ending_at,
    count(DISTINCT other.unique_id) AS clashes, min(other.unique_id) AS first_clash
FROM timed AS this
JOIN timed AS other
    ON other.expert = this.expert AND other.unique_id <> this.unique_id
    AND other.starting_at < this.ending_at AND this.starting_at < other.ending_at
GROUP BY ALL
