WITH clean AS (
  SELECT * FROM property_listings
  WHERE NOT (coalesce(price_in_lacs > 2000 OR isnan(price_in_lacs), false)
          OR coalesce(square_ft > 30000 OR isnan(square_ft), false))
), l AS (
  SELECT listing_id, CASE WHEN bhk_no > 0 AND NOT isnan(CAST(bhk_no AS DOUBLE)) THEN ln(bhk_no) END AS b, CASE WHEN square_ft > 0 AND NOT isnan(CAST(square_ft AS DOUBLE)) THEN ln(square_ft) END AS a, CASE WHEN price_in_lacs > 0 AND NOT isnan(CAST(price_in_lacs AS DOUBLE)) THEN ln(price_in_lacs) END AS p FROM clean
), m AS (SELECT min(b) mnb, max(b) mxb, min(a) mna, max(a) mxa, min(p) mnp, max(p) mxp FROM l)
SELECT listing_id, CASE WHEN mxb = mnb THEN CASE WHEN b IS NOT NULL THEN 0.0 END ELSE (b - mnb) / (mxb - mnb) END AS bhk_no, CASE WHEN mxa = mna THEN CASE WHEN a IS NOT NULL THEN 0.0 END ELSE (a - mna) / (mxa - mna) END AS square_ft, CASE WHEN mxp = mnp THEN CASE WHEN p IS NOT NULL THEN 0.0 END ELSE (p - mnp) / (mxp - mnp) END AS price_in_lacs FROM l, m
