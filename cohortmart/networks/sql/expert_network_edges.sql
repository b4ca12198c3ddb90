-- The edges of the network that is ranked: distinct bookings per member and expert.
-- uses: refreshed_expert_bookings, member_email_lookup
SELECT contact_id, expert, count(DISTINCT unique_id) AS weight
FROM refreshed_expert_bookings JOIN member_email_lookup ON email = lower(trim(booker_email, ' '))
WHERE unique_id IS NOT NULL AND expert IS NOT NULL
GROUP BY ALL
