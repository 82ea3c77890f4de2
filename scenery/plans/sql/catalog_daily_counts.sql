WITH k AS (
  SELECT regexp_extract(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$', ['p', 'y', 'm', 'd', 'mode', 'pol', 'name']) AS g
  FROM product_manifests WHERE regexp_matches(key, '^([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([^/]+)/([^/]+)/([^/]+)/manifest\.safe$')),
d AS (SELECT g.p AS product, g.mode AS mode, g.pol AS pol,
             try_cast(format('{:04d}-{:02d}-{:02d}', CAST(g.y AS INTEGER), CAST(g.m AS INTEGER),
                             CAST(g.d AS INTEGER)) AS DATE) AS acq_date
      FROM k)
SELECT acq_date, product, mode, pol, CAST(count(*) AS BIGINT) AS n_products
FROM d WHERE acq_date IS NOT NULL GROUP BY ALL
