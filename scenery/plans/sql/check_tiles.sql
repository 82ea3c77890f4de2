SELECT scene_id, block_index, ingested_at,
       CAST(width AS BIGINT) * height * bands AS expected_length,
       CAST(octet_length(data) AS BIGINT) AS actual_length,
       coalesce(data IS NOT NULL AND octet_length(data) = width * height * bands
                AND width > 0 AND height > 0 AND bands IN (1, 3, 4), false) AS ok
FROM scene_blocks
