WITH v AS (
  SELECT 'price_in_lacs' AS column_name, price_in_lacs AS x FROM property_listings
  WHERE price_in_lacs IS NOT NULL AND NOT isnan(price_in_lacs)
  UNION ALL
  SELECT 'square_ft', square_ft FROM property_listings
  WHERE square_ft IS NOT NULL AND NOT isnan(square_ft)
), q AS (
  SELECT column_name, count(*) AS n,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY column_name
)
SELECT column_name, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
