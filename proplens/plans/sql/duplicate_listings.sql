SELECT listing_id, count(*) AS copies
FROM property_listings
GROUP BY listing_id, posted_by, under_construction, rera, bhk_no, bhk_or_rk, square_ft,
         ready_to_move, resale, address, longitude, latitude, price_in_lacs, listed_at, received_at
HAVING count(*) >= 2
