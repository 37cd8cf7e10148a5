WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), q AS (
  SELECT bhk_no, quantile_cont(price_in_lacs, 0.25) AS q1, quantile_cont(price_in_lacs, 0.75) AS q3
  FROM clean WHERE price_in_lacs IS NOT NULL GROUP BY bhk_no
), w AS (
  SELECT q.bhk_no,
         least(q.q1, min(c.price_in_lacs) FILTER (WHERE c.price_in_lacs >= q.q1 - 1.5 * (q.q3 - q.q1))) AS wl,
         greatest(q.q3, max(c.price_in_lacs) FILTER (WHERE c.price_in_lacs <= q.q3 + 1.5 * (q.q3 - q.q1))) AS wh
  FROM q JOIN clean c ON c.bhk_no IS NOT DISTINCT FROM q.bhk_no AND c.price_in_lacs IS NOT NULL
  GROUP BY q.bhk_no, q.q1, q.q3
)
SELECT c.listing_id, c.bhk_no, c.price_in_lacs
FROM clean c JOIN w ON c.bhk_no IS NOT DISTINCT FROM w.bhk_no
WHERE c.price_in_lacs < w.wl OR c.price_in_lacs > w.wh
