-- The expert bookings whose vertical is suggested, with the one that they went to.
SELECT unique_id, min(nullif(primary_vertical_from_expert_from_slot, '')) AS actual_vertical
FROM expert_raw
WHERE unique_id IS NOT NULL AND agenda <> ''
    AND start_local_from_slot >= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY unique_id
