-- Every row of the three feeds with the member that its own address matches best.
-- uses: activity_candidates, member_email_lookup
SELECT
    event_key, source_system, booker_email_norm, event_at, contact_id,
    coalesce(match_rank, 99) AS match_rank
FROM activity_candidates LEFT JOIN member_email_lookup ON email = booker_email_norm
