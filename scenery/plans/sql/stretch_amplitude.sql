WITH r AS (SELECT * FROM amplitudes
           WHERE band_name = 'Amplitude_HH' AND len(samples) = height * width),
once AS (SELECT product_name FROM r GROUP BY product_name HAVING count(*) = 1),
s AS (SELECT r.product_name, r.width, r.samples, unnest(range(1, len(r.samples) + 1)) AS i
      FROM r WHERE r.product_name IN (SELECT product_name FROM once))
SELECT product_name, CAST((i - 1) // width AS INTEGER) AS y, CAST((i - 1) % width AS INTEGER) AS x,
       CAST(CASE WHEN samples[i] IS NULL THEN 0
                 ELSE floor(255 * least(greatest(samples[i] / 1000.0, 0), 1) + 0.5) END AS INTEGER) AS v
FROM s
