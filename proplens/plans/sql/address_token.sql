SELECT listing_id, string_split(address, ',')[2] AS city_token FROM property_listings
