WITH a AS (
  SELECT trim(city) AS city, trim(state) AS state, 1 AS pr, 'city_states' AS source FROM city_states
  UNION ALL SELECT trim(city), trim(state), 2, 'city_register' FROM city_register
  UNION ALL SELECT trim(city), trim(admin_name), 3, 'city_gazetteer' FROM city_gazetteer
), f AS (SELECT * FROM a WHERE city <> '' AND state IS NOT NULL AND state <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY pr, state COLLATE "C") AS rn FROM f)
SELECT city, state, source FROM r WHERE rn = 1
