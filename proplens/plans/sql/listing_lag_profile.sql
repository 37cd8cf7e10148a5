WITH lags AS (
  SELECT make_date(1970, 1, 1) + CAST(floor(epoch_us(listed_at) / 86400000000) AS INTEGER) AS day,
         (epoch_us(received_at) - epoch_us(listed_at)) / 1e6 AS lag
  FROM property_listings WHERE listed_at IS NOT NULL
)
SELECT CAST(day AS DATE) AS day, count(*) AS n, quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag,
       quantile_cont(lag, 0.99) AS p99_lag, max(lag) AS max_lag, count(*) FILTER (lag > 604800) AS late
FROM lags GROUP BY 1
