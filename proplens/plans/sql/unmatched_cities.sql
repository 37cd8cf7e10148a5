WITH pairs AS (
  SELECT DISTINCT city, state FROM (
    SELECT city, state FROM city_states
    UNION ALL SELECT city, state FROM city_register
    UNION ALL SELECT city, admin_name AS state FROM city_gazetteer)
), t AS (SELECT string_split(address, ',')[2] AS city_token FROM property_listings)
SELECT city_token, count(*) AS listings FROM t
WHERE city_token IS NOT NULL AND city_token NOT IN (SELECT city FROM pairs)
GROUP BY city_token
