WITH pairs AS (
  SELECT DISTINCT city, state FROM (
    SELECT city, state FROM city_states
    UNION ALL SELECT city, state FROM city_register
    UNION ALL SELECT city, admin_name AS state FROM city_gazetteer)
), t AS (SELECT listing_id, string_split(address, ',')[2] AS city_token FROM property_listings)
SELECT t.listing_id, coalesce(p.state, 'Other') AS state FROM t LEFT JOIN pairs p ON t.city_token = p.city
