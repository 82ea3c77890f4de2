WITH g AS (
  SELECT *, coalesce(data IS NOT NULL AND octet_length(data) = width * height * bands, false) AS good
  FROM scene_blocks),
per_block AS (
  SELECT scene_id, block_index, count(*) AS n_rows,
         count(DISTINCT (scene_id, block_index, x, y, width, height, bands, data, ingested_at)) AS n_distinct,
         sum(CASE WHEN good THEN 0 ELSE 1 END) AS bad,
         max(CASE WHEN good THEN x + width END) AS xe,
         max(CASE WHEN good THEN y + height END) AS ye,
         min(CASE WHEN good THEN bands END) AS bmin,
         max(CASE WHEN good THEN bands END) AS bmax,
         count(DISTINCT CASE WHEN good THEN ingested_at END) AS n_times
  FROM g GROUP BY scene_id, block_index)
SELECT scene_id, CAST(max(xe) AS INTEGER) AS width, CAST(max(ye) AS INTEGER) AS height,
       CAST(CASE WHEN min(bmin) = max(bmax) THEN min(bmin) END AS INTEGER) AS bands,
       CAST(ceil(max(xe) / 64) * ceil(max(ye) / 64) AS BIGINT) AS grid_blocks,
       CAST(count(xe) AS BIGINT) AS present_blocks,
       CAST(sum(bad) AS BIGINT) AS bad_rows,
       CAST(sum(n_rows - n_distinct) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN n_times > 1 THEN 1 ELSE 0 END) AS BIGINT) AS redelivered_blocks
FROM per_block GROUP BY scene_id
