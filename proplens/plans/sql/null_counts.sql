SELECT * FROM (VALUES
  ('listing_id', 'bigint', (SELECT count(*) - count(listing_id) FROM property_listings)),
  ('posted_by', 'string', (SELECT count(*) - count(posted_by) FROM property_listings)),
  ('under_construction', 'int', (SELECT count(*) - count(under_construction) FROM property_listings)),
  ('rera', 'int', (SELECT count(*) - count(rera) FROM property_listings)),
  ('bhk_no', 'int', (SELECT count(*) - count(bhk_no) FROM property_listings)),
  ('bhk_or_rk', 'string', (SELECT count(*) - count(bhk_or_rk) FROM property_listings)),
  ('square_ft', 'double', (SELECT count(*) - count(square_ft) FROM property_listings)),
  ('ready_to_move', 'int', (SELECT count(*) - count(ready_to_move) FROM property_listings)),
  ('resale', 'int', (SELECT count(*) - count(resale) FROM property_listings)),
  ('address', 'string', (SELECT count(*) - count(address) FROM property_listings)),
  ('longitude', 'double', (SELECT count(*) - count(longitude) FROM property_listings)),
  ('latitude', 'double', (SELECT count(*) - count(latitude) FROM property_listings)),
  ('price_in_lacs', 'double', (SELECT count(*) - count(price_in_lacs) FROM property_listings)),
  ('listed_at', 'timestamp', (SELECT count(*) - count(listed_at) FROM property_listings)),
  ('received_at', 'timestamp', (SELECT count(*) - count(received_at) FROM property_listings))
) AS t(column_name, data_type, null_count)
