WITH k AS (
  SELECT key, content,
         regexp_extract(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$', ['p', 'y', 'm', 'd', 'mode', 'pol', 'name']) AS g
  FROM product_manifests WHERE regexp_matches(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$')),
d AS (SELECT key, content, g,
             try_cast(format('{:04d}-{:02d}-{:02d}', CAST(g.y AS INTEGER), CAST(g.m AS INTEGER),
                             CAST(g.d AS INTEGER)) AS DATE) AS acq_date
      FROM k),
r AS (SELECT min(acq_date) AS lo, max(acq_date) AS hi FROM d)
SELECT g.name AS product_name, regexp_replace(key, 'manifest\.safe$', '') AS prefix,
       g.p AS product, acq_date, g.mode AS mode, g.pol AS pol, content AS manifest
FROM d, r
WHERE acq_date IS NOT NULL AND g.p = 'GRD' AND g.mode = 'EW' AND g.pol = 'DH'
  AND g.m = CAST(CAST(g.m AS INTEGER) AS VARCHAR) AND g.d = CAST(CAST(g.d AS INTEGER) AS VARCHAR)
  AND acq_date BETWEEN lo AND hi
