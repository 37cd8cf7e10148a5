WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), long AS (
  SELECT 'posted_by' AS feature, CAST(posted_by AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'under_construction' AS feature, CAST(under_construction AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'rera' AS feature, CAST(rera AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'bhk_no' AS feature, CAST(bhk_no AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'bhk_or_rk' AS feature, CAST(bhk_or_rk AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'ready_to_move' AS feature, CAST(ready_to_move AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'resale' AS feature, CAST(resale AS VARCHAR) AS value FROM clean
)
SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value
