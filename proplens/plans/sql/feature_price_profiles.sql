WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), long AS (
  SELECT 'posted_by' AS feature, CAST(posted_by AS VARCHAR) AS value, price_in_lacs AS p FROM clean
  UNION ALL SELECT 'under_construction' AS feature, CAST(under_construction AS VARCHAR) AS value, price_in_lacs AS p FROM clean
  UNION ALL SELECT 'rera' AS feature, CAST(rera AS VARCHAR) AS value, price_in_lacs AS p FROM clean
  UNION ALL SELECT 'bhk_no' AS feature, CAST(bhk_no AS VARCHAR) AS value, price_in_lacs AS p FROM clean
  UNION ALL SELECT 'ready_to_move' AS feature, CAST(ready_to_move AS VARCHAR) AS value, price_in_lacs AS p FROM clean
  UNION ALL SELECT 'resale' AS feature, CAST(resale AS VARCHAR) AS value, price_in_lacs AS p FROM clean
), q AS (
  SELECT feature, value, count(*) AS n, count(p) AS n_priced,
         quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
  FROM long GROUP BY feature, value
), w AS (
  SELECT q.feature, q.value,
         least(q.q1, min(l.p) FILTER (WHERE l.p >= q.q1 - 1.5 * (q.q3 - q.q1))) AS wl,
         greatest(q.q3, max(l.p) FILTER (WHERE l.p <= q.q3 + 1.5 * (q.q3 - q.q1))) AS wh
  FROM q JOIN long l ON l.feature = q.feature AND l.value IS NOT DISTINCT FROM q.value
  GROUP BY q.feature, q.value, q.q1, q.q3
), o AS (
  SELECT w.feature, w.value, count(l.p) FILTER (WHERE l.p < w.wl OR l.p > w.wh) AS n_outliers
  FROM w JOIN long l ON l.feature = w.feature AND l.value IS NOT DISTINCT FROM w.value
  GROUP BY w.feature, w.value
)
SELECT q.feature, q.value, q.n, q.n_priced, q.q1, q.median, q.q3, w.wl AS whisker_low, w.wh AS whisker_high,
       coalesce(o.n_outliers, 0) AS n_outliers
FROM q LEFT JOIN w ON q.feature = w.feature AND q.value IS NOT DISTINCT FROM w.value
       LEFT JOIN o ON q.feature = o.feature AND q.value IS NOT DISTINCT FROM o.value
