-- The CSV records that fit the raw table, with their fields as a list.
WITH cut AS (
    SELECT record_no, [
        CASE
            WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
            ELSE nullif(field, '')
        END
        FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM expert_export
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){35}')
)
SELECT *
FROM cut
WHERE regexp_full_match(coalesce(f[1], '0') || ',' || coalesce(f[27], '0'), '[+-]?\d+,[+-]?\d+')
    AND (f[1] IS NULL OR try_cast(f[1] AS BIGINT) IS NOT NULL)
    AND (f[27] IS NULL OR try_cast(f[27] AS INTEGER) IS NOT NULL)
    AND list_bool_and([
        strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM written
        FOR written IN [f[11], f[12], f[13], f[32]]
    ])
