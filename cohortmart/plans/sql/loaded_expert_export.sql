-- The raw table as a complete export leaves it.
-- uses: typed_export_records
SELECT * EXCLUDE (record_no) FROM typed_export_records
