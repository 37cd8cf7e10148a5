WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), b AS (SELECT square_ft AS x, price_in_lacs AS y FROM clean WHERE square_ft IS NOT NULL AND price_in_lacs IS NOT NULL),
l AS (SELECT regr_slope(y, x) AS s, regr_intercept(y, x) AS i, avg(y) AS ybar FROM b)
SELECT count(*) AS n, avg((y - (i + s * x)) ^ 2) AS mse, sqrt(avg((y - (i + s * x)) ^ 2)) AS rmse,
       CASE WHEN sum((y - ybar) ^ 2) > 0 THEN 1 - sum((y - (i + s * x)) ^ 2) / sum((y - ybar) ^ 2) END AS r2
FROM b, l
