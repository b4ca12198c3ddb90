-- The raw table after a partial export has been merged into it.
-- uses: typed_export_records
WITH incoming AS (
    SELECT * EXCLUDE (record_no)
    FROM typed_export_records
    WHERE unique_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY unique_id)
), merged AS (
    SELECT *, 'kept' AS merge_action FROM expert_raw ANTI JOIN incoming USING (unique_id)
    UNION ALL
    SELECT *, 'updated' FROM incoming SEMI JOIN expert_raw USING (unique_id)
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN expert_raw USING (unique_id)
)
SELECT
    id, unique_id, student_email, start_local_from_slot, location_from_slot, no_show_tracking,
    merge_action
FROM merged
