WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), q AS (
  SELECT bhk_no, count(*) AS n, quantile_cont(price_in_lacs, 0.25) AS q1,
         quantile_cont(price_in_lacs, 0.5) AS median, quantile_cont(price_in_lacs, 0.75) AS q3
  FROM clean WHERE price_in_lacs IS NOT NULL GROUP BY bhk_no
), w AS (
  SELECT q.bhk_no, q.n, q.q1, q.median, q.q3,
         min(c.price_in_lacs) FILTER (WHERE c.price_in_lacs >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo_in,
         max(c.price_in_lacs) FILTER (WHERE c.price_in_lacs <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi_in
  FROM q JOIN clean c ON c.bhk_no IS NOT DISTINCT FROM q.bhk_no AND c.price_in_lacs IS NOT NULL
  GROUP BY ALL
)
SELECT bhk_no, n, q1, median, q3, least(q1, lo_in) AS whisker_low, greatest(q3, hi_in) AS whisker_high FROM w
