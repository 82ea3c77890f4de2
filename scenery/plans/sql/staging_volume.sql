WITH p AS (SELECT DISTINCT regexp_replace(key, 'manifest\.safe$', '') AS prefix
           FROM product_manifests WHERE suffix(key, 'manifest.safe'))
SELECT p.prefix, CAST(count(o.key) AS BIGINT) AS n_objects,
       CAST(coalesce(sum(o.size), 0) AS BIGINT) AS total_bytes,
       coalesce(bool_or(starts_with(substr(o.key, length(p.prefix) + 1), 'measurement/')
                        AND suffix(o.key, '.tiff') AND o.size > 0), false) AS has_measurement
FROM p LEFT JOIN product_objects o ON starts_with(o.key, p.prefix)
GROUP BY p.prefix
