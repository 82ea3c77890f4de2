WITH e AS (SELECT scene_id, max(x + width) AS W, max(y + height) AS H FROM scene_blocks GROUP BY scene_id),
t AS (SELECT DISTINCT least(512, W, H) AS t FROM e
      WHERE (least(512, W, H) >= W OR least(512, W, H) - 32 > 0)
        AND (least(512, W, H) >= H OR least(512, W, H) - 32 > 0)),
p AS (SELECT t AS height, t AS width, ty, tx
      FROM t, LATERAL (SELECT unnest(range(0, t)) AS ty) a, LATERAL (SELECT unnest(range(0, t)) AS tx) b),
w AS (SELECT *, greatest(exp(-((ty - (height - 1) / 2.0) ^ 2 + (tx - (width - 1) / 2.0) ^ 2)
                              / (2 * (0.5 * least(height, width)) ^ 2)), 0.001) AS weight
      FROM p)
SELECT CAST(height AS INTEGER) AS height, CAST(width AS INTEGER) AS width,
       CAST(ty AS INTEGER) AS ty, CAST(tx AS INTEGER) AS tx, weight,
       CAST(floor(1048576 * weight + 0.5) AS BIGINT) AS iweight
FROM w
