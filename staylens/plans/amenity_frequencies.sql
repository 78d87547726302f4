-- Listings per amenity, share of all listings and mean price.
WITH a AS (SELECT id, price, unnest(list_distinct(amenities)) AS amenity FROM listings)
SELECT amenity, count(*) AS listings, avg(price) AS mean_price, count(*) / (SELECT count(*) FROM listings) AS share
FROM a GROUP BY amenity
