-- Accepted CSV records in the columns of the raw table, with their position in the export.
-- uses: accepted_export_records
SELECT 0::BIGINT AS record_no, * FROM expert_raw WHERE false
UNION ALL
SELECT
    record_no, f[1]::BIGINT, f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10],
    f[11]::TIMESTAMP, f[12]::TIMESTAMP, f[13]::TIMESTAMP, f[14], f[15], f[16], f[17], f[18], f[19],
    f[20], f[21], f[22], f[23], f[24], f[25], f[26], f[27]::INTEGER, f[28], f[29], f[30], f[31],
    f[32]::TIMESTAMP, f[33], f[34], f[35]
FROM accepted_export_records
