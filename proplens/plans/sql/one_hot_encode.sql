WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
)
SELECT listing_id,
  CASE WHEN posted_by = 'Owner' THEN 1 ELSE 0 END AS posted_by_owner,
  CASE WHEN posted_by = 'Dealer' THEN 1 ELSE 0 END AS posted_by_dealer,
  CASE WHEN posted_by = 'Builder' THEN 1 ELSE 0 END AS posted_by_builder,
  CASE WHEN bhk_or_rk = 'BHK' THEN 1 ELSE 0 END AS bhk_or_rk_bhk,
  CASE WHEN bhk_or_rk = 'RK' THEN 1 ELSE 0 END AS bhk_or_rk_rk
FROM clean
