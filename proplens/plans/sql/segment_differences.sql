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
), s AS (SELECT *, CASE WHEN price_in_lacs IS NULL THEN NULL WHEN CAST(price_in_lacs AS DOUBLE) <= 0.3 THEN 'low' WHEN CAST(price_in_lacs AS DOUBLE) <= 0.7 THEN 'standard' ELSE 'high' END AS segment FROM ft), long AS (
  SELECT segment, 'under_construction' AS feature, CAST(under_construction AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'rera' AS feature, CAST(rera AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'bhk_no' AS feature, CAST(bhk_no AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'square_ft' AS feature, CAST(square_ft AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'ready_to_move' AS feature, CAST(ready_to_move AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'resale' AS feature, CAST(resale AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'posted_by_owner' AS feature, CAST(posted_by_owner AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'posted_by_dealer' AS feature, CAST(posted_by_dealer AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'posted_by_builder' AS feature, CAST(posted_by_builder AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'bhk_or_rk_bhk' AS feature, CAST(bhk_or_rk_bhk AS DOUBLE) AS v FROM s
  UNION ALL SELECT segment, 'state_mean_encoding' AS feature, CAST(state_mean_encoding AS DOUBLE) AS v FROM s
), k AS (
  SELECT sg.segment, fe.feature FROM (VALUES ('low'), ('standard'), ('high')) AS sg(segment), (VALUES ('under_construction'), ('rera'), ('bhk_no'), ('square_ft'), ('ready_to_move'), ('resale'), ('posted_by_owner'), ('posted_by_dealer'), ('posted_by_builder'), ('bhk_or_rk_bhk'), ('state_mean_encoding')) AS fe(feature)
), mm AS (SELECT segment, feature, avg(v) AS mean FROM long WHERE segment IS NOT NULL GROUP BY segment, feature),
sm AS (SELECT k.segment, k.feature, mm.mean FROM k LEFT JOIN mm ON k.segment = mm.segment AND k.feature = mm.feature), p AS (
  SELECT feature, max(CASE WHEN segment = 'low' THEN mean END) AS lo,
         max(CASE WHEN segment = 'standard' THEN mean END) AS st,
         max(CASE WHEN segment = 'high' THEN mean END) AS hi
  FROM sm GROUP BY feature
)
SELECT feature, (lo - st) / nullif(st, 0) AS low_vs_standard, (lo - hi) / nullif(hi, 0) AS low_vs_high,
       (st - hi) / nullif(hi, 0) AS standard_vs_high FROM p
