-- Portfolio of each host over all listings.
SELECT host_id, count(*) AS listings,
  count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes,
  count(DISTINCT neighbourhood) AS areas,
  avg(price) AS mean_price,
  max(host_listings_count) AS reported_count
FROM listings GROUP BY host_id
