WITH pairs AS (
  SELECT DISTINCT city, state FROM (
    SELECT city, state FROM city_states
    UNION ALL SELECT city, state FROM city_register
    UNION ALL SELECT city, admin_name AS state FROM city_gazetteer)
), m AS (SELECT city, count(*) AS n_pairs FROM pairs GROUP BY city HAVING count(*) >= 2),
t AS (SELECT string_split(address, ',')[2] AS city_token FROM property_listings),
h AS (SELECT city_token, count(*) AS listings FROM t GROUP BY city_token)
SELECT m.city, m.n_pairs, coalesce(h.listings, 0) AS listings, coalesce(h.listings, 0) * (m.n_pairs - 1) AS extra_rows
FROM m LEFT JOIN h ON h.city_token = m.city
