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
), q AS (
  SELECT state, quantile_cont(price_in_lacs, 0.25) AS q1, quantile_cont(price_in_lacs, 0.75) AS q3
  FROM enriched WHERE price_in_lacs IS NOT NULL GROUP BY state
), w AS (
  SELECT q.state,
         least(q.q1, min(e.price_in_lacs) FILTER (WHERE e.price_in_lacs >= q.q1 - 1.5 * (q.q3 - q.q1))) AS wl,
         greatest(q.q3, max(e.price_in_lacs) FILTER (WHERE e.price_in_lacs <= q.q3 + 1.5 * (q.q3 - q.q1))) AS wh
  FROM q JOIN enriched e ON e.state = q.state AND e.price_in_lacs IS NOT NULL
  GROUP BY q.state, q.q1, q.q3
)
SELECT e.listing_id, e.state, e.price_in_lacs FROM enriched e JOIN w ON e.state = w.state
WHERE e.price_in_lacs < w.wl OR e.price_in_lacs > w.wh
