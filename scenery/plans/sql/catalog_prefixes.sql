WITH k AS (
  SELECT regexp_extract(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$', ['p', 'y', 'm', 'd', 'mode', 'pol', 'name']) AS g
  FROM product_manifests WHERE regexp_matches(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$')),
d AS (SELECT try_cast(format('{:04d}-{:02d}-{:02d}', CAST(g.y AS INTEGER), CAST(g.m AS INTEGER),
                             CAST(g.d AS INTEGER)) AS DATE) AS acq_date FROM k),
r AS (SELECT min(acq_date) AS lo, max(acq_date) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
p AS (SELECT day, 'GRD/' || year(day) || '/' || month(day) || '/' || day(day) || '/EW/DH/' AS prefix FROM days),
found AS (SELECT regexp_extract(key, '^(.*/)[^/]+/manifest\.safe$', 1) AS prefix, count(*) AS n
          FROM product_manifests GROUP BY 1)
SELECT p.day, p.prefix, CAST(coalesce(found.n, 0) AS BIGINT) AS n_products
FROM p LEFT JOIN found ON p.prefix = found.prefix
