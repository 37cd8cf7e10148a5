SELECT * FROM (VALUES
 ('price_over_cap', (SELECT count(*) FROM property_listings WHERE price_in_lacs > 2000 OR isnan(price_in_lacs))),
 ('area_over_cap', (SELECT count(*) FROM property_listings WHERE square_ft > 30000 OR isnan(square_ft))),
 ('price_not_positive', (SELECT count(*) FROM property_listings WHERE price_in_lacs <= 0)),
 ('area_not_positive', (SELECT count(*) FROM property_listings WHERE square_ft <= 0)),
 ('bedrooms_not_positive', (SELECT count(*) FROM property_listings WHERE bhk_no <= 0)),
 ('no_city_token', (SELECT count(*) FROM property_listings WHERE address IS NULL OR strpos(address, ',') = 0)),
 ('unknown_posted_by', (SELECT count(*) FROM property_listings WHERE posted_by IS NULL OR posted_by NOT IN ('Owner', 'Dealer', 'Builder'))),
 ('unknown_bhk_or_rk', (SELECT count(*) FROM property_listings WHERE bhk_or_rk IS NULL OR bhk_or_rk NOT IN ('BHK', 'RK')))
) AS t(rule, violations)
