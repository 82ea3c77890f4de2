WITH e AS (SELECT scene_id, max(x + width) AS W, max(y + height) AS H FROM scene_blocks GROUP BY scene_id),
s AS (SELECT scene_id, W, H, range(0, W, 480) AS sx, range(0, H, 480) AS sy FROM e)
SELECT scene_id, CAST((iy - 1) * len(sx) + (ix - 1) AS INTEGER) AS tile_index,
       CAST(sx[ix] AS INTEGER) AS x, CAST(sy[iy] AS INTEGER) AS y,
       CAST(least(512, W - sx[ix]) AS INTEGER) AS width,
       CAST(least(512, H - sy[iy]) AS INTEGER) AS height
FROM s, LATERAL (SELECT unnest(range(1, len(s.sx) + 1)) AS ix) a,
        LATERAL (SELECT unnest(range(1, len(s.sy) + 1)) AS iy) b
