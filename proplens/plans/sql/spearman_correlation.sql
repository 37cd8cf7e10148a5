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
), logs AS (
  SELECT *, CASE WHEN bhk_no > 0 AND NOT isnan(CAST(bhk_no AS DOUBLE)) THEN ln(bhk_no) END AS lb, CASE WHEN square_ft > 0 AND NOT isnan(CAST(square_ft AS DOUBLE)) THEN ln(square_ft) END AS la, CASE WHEN price_in_lacs > 0 AND NOT isnan(CAST(price_in_lacs AS DOUBLE)) THEN ln(price_in_lacs) END AS lp FROM enriched
), bnd AS (
  SELECT min(lb) AS mnb, max(lb) AS mxb, min(la) AS mna, max(la) AS mxa, min(lp) AS mnp, max(lp) AS mxp FROM logs
), scaled AS (
  SELECT logs.*, CASE WHEN mxb = mnb THEN CASE WHEN lb IS NOT NULL THEN 0.0 END ELSE (lb - mnb) / (mxb - mnb) END AS sb, CASE WHEN mxa = mna THEN CASE WHEN la IS NOT NULL THEN 0.0 END ELSE (la - mna) / (mxa - mna) END AS sa, CASE WHEN mxp = mnp THEN CASE WHEN lp IS NOT NULL THEN 0.0 END ELSE (lp - mnp) / (mxp - mnp) END AS sp
  FROM logs, bnd
), means AS (
  SELECT state, avg(sp) AS mean_sp FROM scaled GROUP BY state
), ft AS (
  SELECT s.listing_id,
    CAST(s.under_construction AS FLOAT) AS under_construction, CAST(s.rera AS FLOAT) AS rera,
    CAST(s.sb AS FLOAT) AS bhk_no, CAST(s.sa AS FLOAT) AS square_ft,
    CAST(s.ready_to_move AS FLOAT) AS ready_to_move, CAST(s.resale AS FLOAT) AS resale,
    CAST(CASE WHEN s.posted_by = 'Owner' THEN 1 ELSE 0 END AS FLOAT) AS posted_by_owner,
    CAST(CASE WHEN s.posted_by = 'Dealer' THEN 1 ELSE 0 END AS FLOAT) AS posted_by_dealer,
    CAST(CASE WHEN s.posted_by = 'Builder' THEN 1 ELSE 0 END AS FLOAT) AS posted_by_builder,
    CAST(CASE WHEN s.bhk_or_rk = 'BHK' THEN 1 ELSE 0 END AS FLOAT) AS bhk_or_rk_bhk,
    CAST(m.mean_sp AS FLOAT) AS state_mean_encoding,
    CAST(s.sp AS FLOAT) AS price_in_lacs
  FROM scaled s LEFT JOIN means m ON s.state = m.state
), d AS (
  SELECT * FROM ft WHERE under_construction IS NOT NULL AND NOT isnan(under_construction) AND rera IS NOT NULL AND NOT isnan(rera) AND bhk_no IS NOT NULL AND NOT isnan(bhk_no) AND square_ft IS NOT NULL AND NOT isnan(square_ft) AND ready_to_move IS NOT NULL AND NOT isnan(ready_to_move) AND resale IS NOT NULL AND NOT isnan(resale) AND posted_by_owner IS NOT NULL AND NOT isnan(posted_by_owner) AND posted_by_dealer IS NOT NULL AND NOT isnan(posted_by_dealer) AND posted_by_builder IS NOT NULL AND NOT isnan(posted_by_builder) AND bhk_or_rk_bhk IS NOT NULL AND NOT isnan(bhk_or_rk_bhk) AND state_mean_encoding IS NOT NULL AND NOT isnan(state_mean_encoding) AND price_in_lacs IS NOT NULL AND NOT isnan(price_in_lacs)
), r AS (
  SELECT
    rank() OVER (ORDER BY under_construction) + (count(*) OVER (PARTITION BY under_construction) - 1) / 2.0 AS r_under_construction,
    rank() OVER (ORDER BY rera) + (count(*) OVER (PARTITION BY rera) - 1) / 2.0 AS r_rera,
    rank() OVER (ORDER BY bhk_no) + (count(*) OVER (PARTITION BY bhk_no) - 1) / 2.0 AS r_bhk_no,
    rank() OVER (ORDER BY square_ft) + (count(*) OVER (PARTITION BY square_ft) - 1) / 2.0 AS r_square_ft,
    rank() OVER (ORDER BY ready_to_move) + (count(*) OVER (PARTITION BY ready_to_move) - 1) / 2.0 AS r_ready_to_move,
    rank() OVER (ORDER BY resale) + (count(*) OVER (PARTITION BY resale) - 1) / 2.0 AS r_resale,
    rank() OVER (ORDER BY posted_by_owner) + (count(*) OVER (PARTITION BY posted_by_owner) - 1) / 2.0 AS r_posted_by_owner,
    rank() OVER (ORDER BY posted_by_dealer) + (count(*) OVER (PARTITION BY posted_by_dealer) - 1) / 2.0 AS r_posted_by_dealer,
    rank() OVER (ORDER BY posted_by_builder) + (count(*) OVER (PARTITION BY posted_by_builder) - 1) / 2.0 AS r_posted_by_builder,
    rank() OVER (ORDER BY bhk_or_rk_bhk) + (count(*) OVER (PARTITION BY bhk_or_rk_bhk) - 1) / 2.0 AS r_bhk_or_rk_bhk,
    rank() OVER (ORDER BY state_mean_encoding) + (count(*) OVER (PARTITION BY state_mean_encoding) - 1) / 2.0 AS r_state_mean_encoding,
    rank() OVER (ORDER BY price_in_lacs) + (count(*) OVER (PARTITION BY price_in_lacs) - 1) / 2.0 AS r_price_in_lacs
  FROM d
), c AS (
  SELECT 'under_construction' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_under_construction) >= 2 AND regr_sxx(r_price_in_lacs, r_under_construction) > 0 AND regr_syy(r_price_in_lacs, r_under_construction) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_under_construction) / sqrt(regr_sxx(r_price_in_lacs, r_under_construction) * regr_syy(r_price_in_lacs, r_under_construction)))) END AS corr FROM r
  UNION ALL SELECT 'rera' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_rera) >= 2 AND regr_sxx(r_price_in_lacs, r_rera) > 0 AND regr_syy(r_price_in_lacs, r_rera) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_rera) / sqrt(regr_sxx(r_price_in_lacs, r_rera) * regr_syy(r_price_in_lacs, r_rera)))) END AS corr FROM r
  UNION ALL SELECT 'bhk_no' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_bhk_no) >= 2 AND regr_sxx(r_price_in_lacs, r_bhk_no) > 0 AND regr_syy(r_price_in_lacs, r_bhk_no) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_bhk_no) / sqrt(regr_sxx(r_price_in_lacs, r_bhk_no) * regr_syy(r_price_in_lacs, r_bhk_no)))) END AS corr FROM r
  UNION ALL SELECT 'square_ft' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_square_ft) >= 2 AND regr_sxx(r_price_in_lacs, r_square_ft) > 0 AND regr_syy(r_price_in_lacs, r_square_ft) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_square_ft) / sqrt(regr_sxx(r_price_in_lacs, r_square_ft) * regr_syy(r_price_in_lacs, r_square_ft)))) END AS corr FROM r
  UNION ALL SELECT 'ready_to_move' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_ready_to_move) >= 2 AND regr_sxx(r_price_in_lacs, r_ready_to_move) > 0 AND regr_syy(r_price_in_lacs, r_ready_to_move) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_ready_to_move) / sqrt(regr_sxx(r_price_in_lacs, r_ready_to_move) * regr_syy(r_price_in_lacs, r_ready_to_move)))) END AS corr FROM r
  UNION ALL SELECT 'resale' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_resale) >= 2 AND regr_sxx(r_price_in_lacs, r_resale) > 0 AND regr_syy(r_price_in_lacs, r_resale) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_resale) / sqrt(regr_sxx(r_price_in_lacs, r_resale) * regr_syy(r_price_in_lacs, r_resale)))) END AS corr FROM r
  UNION ALL SELECT 'posted_by_owner' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_posted_by_owner) >= 2 AND regr_sxx(r_price_in_lacs, r_posted_by_owner) > 0 AND regr_syy(r_price_in_lacs, r_posted_by_owner) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_posted_by_owner) / sqrt(regr_sxx(r_price_in_lacs, r_posted_by_owner) * regr_syy(r_price_in_lacs, r_posted_by_owner)))) END AS corr FROM r
  UNION ALL SELECT 'posted_by_dealer' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_posted_by_dealer) >= 2 AND regr_sxx(r_price_in_lacs, r_posted_by_dealer) > 0 AND regr_syy(r_price_in_lacs, r_posted_by_dealer) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_posted_by_dealer) / sqrt(regr_sxx(r_price_in_lacs, r_posted_by_dealer) * regr_syy(r_price_in_lacs, r_posted_by_dealer)))) END AS corr FROM r
  UNION ALL SELECT 'posted_by_builder' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_posted_by_builder) >= 2 AND regr_sxx(r_price_in_lacs, r_posted_by_builder) > 0 AND regr_syy(r_price_in_lacs, r_posted_by_builder) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_posted_by_builder) / sqrt(regr_sxx(r_price_in_lacs, r_posted_by_builder) * regr_syy(r_price_in_lacs, r_posted_by_builder)))) END AS corr FROM r
  UNION ALL SELECT 'bhk_or_rk_bhk' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_bhk_or_rk_bhk) >= 2 AND regr_sxx(r_price_in_lacs, r_bhk_or_rk_bhk) > 0 AND regr_syy(r_price_in_lacs, r_bhk_or_rk_bhk) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_bhk_or_rk_bhk) / sqrt(regr_sxx(r_price_in_lacs, r_bhk_or_rk_bhk) * regr_syy(r_price_in_lacs, r_bhk_or_rk_bhk)))) END AS corr FROM r
  UNION ALL SELECT 'state_mean_encoding' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_state_mean_encoding) >= 2 AND regr_sxx(r_price_in_lacs, r_state_mean_encoding) > 0 AND regr_syy(r_price_in_lacs, r_state_mean_encoding) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_state_mean_encoding) / sqrt(regr_sxx(r_price_in_lacs, r_state_mean_encoding) * regr_syy(r_price_in_lacs, r_state_mean_encoding)))) END AS corr FROM r
  UNION ALL SELECT 'price_in_lacs' AS feature, CASE WHEN regr_count(r_price_in_lacs, r_price_in_lacs) >= 2 AND regr_sxx(r_price_in_lacs, r_price_in_lacs) > 0 AND regr_syy(r_price_in_lacs, r_price_in_lacs) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(r_price_in_lacs, r_price_in_lacs) / sqrt(regr_sxx(r_price_in_lacs, r_price_in_lacs) * regr_syy(r_price_in_lacs, r_price_in_lacs)))) END AS corr FROM r
)
SELECT feature, corr FROM c
