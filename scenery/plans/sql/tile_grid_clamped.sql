WITH e AS (SELECT scene_id, max(x + width) AS W, max(y + height) AS H FROM scene_blocks GROUP BY scene_id),
t AS (SELECT *, least(512, W, H) AS t FROM e),
v AS (SELECT * FROM t WHERE (t >= W OR t - 32 > 0) AND (t >= H OR t - 32 > 0)),
s AS (
  SELECT scene_id, t,
         list_sort(list_distinct(CASE WHEN t >= W THEN [0]
                                      ELSE list_concat(range(0, W - t + 1, t - 32), [W - t]) END)) AS sx,
         list_sort(list_distinct(CASE WHEN t >= H THEN [0]
                                      ELSE list_concat(range(0, H - t + 1, t - 32), [H - t]) END)) AS sy
  FROM v)
SELECT scene_id, CAST((iy - 1) * len(sx) + (ix - 1) AS INTEGER) AS tile_index,
       CAST(sx[ix] AS INTEGER) AS x, CAST(sy[iy] AS INTEGER) AS y,
       CAST(t AS INTEGER) AS width, CAST(t AS INTEGER) AS height
FROM s, LATERAL (SELECT unnest(range(1, len(s.sx) + 1)) AS ix) a,
        LATERAL (SELECT unnest(range(1, len(s.sy) + 1)) AS iy) b
