WITH v AS (
  SELECT 'p' AS c, price_in_lacs AS x FROM property_listings WHERE price_in_lacs IS NOT NULL AND NOT isnan(price_in_lacs)
  UNION ALL SELECT 'a', square_ft FROM property_listings WHERE square_ft IS NOT NULL AND NOT isnan(square_ft)
), q AS (
  SELECT c, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY c
), f AS (
  SELECT max(CASE WHEN c = 'p' THEN q1 - 1.5 * (q3 - q1) END) AS plo,
         max(CASE WHEN c = 'p' THEN q3 + 1.5 * (q3 - q1) END) AS phi,
         max(CASE WHEN c = 'a' THEN q1 - 1.5 * (q3 - q1) END) AS alo,
         max(CASE WHEN c = 'a' THEN q3 + 1.5 * (q3 - q1) END) AS ahi
  FROM q
)
SELECT l.* FROM property_listings l, f
WHERE (l.price_in_lacs IS NULL OR (NOT isnan(l.price_in_lacs) AND l.price_in_lacs BETWEEN f.plo AND f.phi))
  AND (l.square_ft IS NULL OR (NOT isnan(l.square_ft) AND l.square_ft BETWEEN f.alo AND f.ahi))
