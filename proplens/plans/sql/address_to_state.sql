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
  SELECT c.listing_id, c.posted_by, c.under_construction, c.rera, c.bhk_no, c.bhk_or_rk,
         c.square_ft, c.ready_to_move, c.resale, c.price_in_lacs, c.listed_at, c.received_at,
         coalesce(p.state, 'Other') AS state
  FROM clean c LEFT JOIN pairs p ON string_split(c.address, ',')[2] = p.city
)
SELECT * FROM enriched
