WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), pairs AS (
  SELECT DISTINCT city, state FROM (
    SELECT city, state FROM city_states
    UNION ALL SELECT city, state FROM city_register
    UNION ALL SELECT city, admin_name AS state FROM city_gazetteer)
), enriched AS (
  SELECT c.price_in_lacs, c.listed_at, coalesce(p.state, 'Other') AS state
  FROM clean c LEFT JOIN pairs p ON string_split(c.address, ',')[2] = p.city
)
SELECT state, CAST(date_trunc('month', timezone('UTC', listed_at)) AS DATE) AS month, count(*) AS n,
       quantile_cont(price_in_lacs, 0.25) AS q1, quantile_cont(price_in_lacs, 0.5) AS median,
       quantile_cont(price_in_lacs, 0.75) AS q3
FROM enriched
WHERE price_in_lacs IS NOT NULL AND listed_at IS NOT NULL
GROUP BY ALL
