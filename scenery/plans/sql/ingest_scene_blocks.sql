SELECT scene_id, block_index, x, y, width, height, bands, data, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY scene_id, block_index
                                   ORDER BY ingested_at DESC, data ASC) AS rn
      FROM scene_blocks
      WHERE data IS NOT NULL AND octet_length(data) = width * height * bands)
WHERE rn = 1
