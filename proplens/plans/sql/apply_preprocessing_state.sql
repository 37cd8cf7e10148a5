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
),
allrows AS (
  SELECT c.listing_id, c.posted_by, c.under_construction, c.rera, c.bhk_no, c.bhk_or_rk,
         c.square_ft, c.ready_to_move, c.resale, c.price_in_lacs, c.listed_at, c.received_at,
         coalesce(p.state, 'Other') AS state
  FROM property_listings c LEFT JOIN pairs p ON string_split(c.address, ',')[2] = p.city
), alllogs AS (
  SELECT *, CASE WHEN bhk_no > 0 AND NOT isnan(CAST(bhk_no AS DOUBLE)) THEN ln(bhk_no) END AS lb, CASE WHEN square_ft > 0 AND NOT isnan(CAST(square_ft AS DOUBLE)) THEN ln(square_ft) END AS la, CASE WHEN price_in_lacs > 0 AND NOT isnan(CAST(price_in_lacs AS DOUBLE)) THEN ln(price_in_lacs) END AS lp FROM allrows
), allscaled AS (
  SELECT alllogs.*, CASE WHEN mxb = mnb THEN CASE WHEN lb IS NOT NULL THEN 0.0 END ELSE (lb - mnb) / (mxb - mnb) END AS sb, CASE WHEN mxa = mna THEN CASE WHEN la IS NOT NULL THEN 0.0 END ELSE (la - mna) / (mxa - mna) END AS sa, CASE WHEN mxp = mnp THEN CASE WHEN lp IS NOT NULL THEN 0.0 END ELSE (lp - mnp) / (mxp - mnp) END AS sp
  FROM alllogs, bnd
)
SELECT s.listing_id,
    CAST(s.under_construction AS DOUBLE) AS under_construction, CAST(s.rera AS DOUBLE) AS rera,
    CAST(s.sb AS DOUBLE) AS bhk_no, CAST(s.sa AS DOUBLE) AS square_ft,
    CAST(s.ready_to_move AS DOUBLE) AS ready_to_move, CAST(s.resale AS DOUBLE) AS resale,
    CAST(CASE WHEN s.posted_by = 'Owner' THEN 1 ELSE 0 END AS DOUBLE) AS posted_by_owner,
    CAST(CASE WHEN s.posted_by = 'Dealer' THEN 1 ELSE 0 END AS DOUBLE) AS posted_by_dealer,
    CAST(CASE WHEN s.posted_by = 'Builder' THEN 1 ELSE 0 END AS DOUBLE) AS posted_by_builder,
    CAST(CASE WHEN s.bhk_or_rk = 'BHK' THEN 1 ELSE 0 END AS DOUBLE) AS bhk_or_rk_bhk,
    CAST(CASE WHEN m.state IS NOT NULL THEN m.mean_sp ELSE (SELECT avg(sp) FROM scaled) END AS DOUBLE) AS state_mean_encoding,
    CAST(s.sp AS DOUBLE) AS price_in_lacs
  FROM allscaled s LEFT JOIN means m ON s.state = m.state
