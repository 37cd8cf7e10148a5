SELECT l.listing_id, l.city, l.latitude, l.longitude
FROM (SELECT *, string_split(address, ',')[2] AS city FROM property_listings) l
WHERE EXISTS (SELECT 1 FROM city_register r WHERE r.city = l.city AND NOT isnan(l.latitude) AND NOT isnan(l.longitude)
              AND abs(l.longitude - r.lat) <= 1 AND abs(l.latitude - r.long) <= 1)
  AND NOT EXISTS (SELECT 1 FROM city_register r WHERE r.city = l.city
                  AND abs(l.latitude - r.lat) <= 1 AND abs(l.longitude - r.long) <= 1)
