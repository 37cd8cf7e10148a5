WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
)
SELECT listing_id, CASE WHEN bhk_no > 0 AND NOT isnan(CAST(bhk_no AS DOUBLE)) THEN ln(bhk_no) END AS bhk_no, CASE WHEN square_ft > 0 AND NOT isnan(CAST(square_ft AS DOUBLE)) THEN ln(square_ft) END AS square_ft, CASE WHEN price_in_lacs > 0 AND NOT isnan(CAST(price_in_lacs AS DOUBLE)) THEN ln(price_in_lacs) END AS price_in_lacs FROM clean
