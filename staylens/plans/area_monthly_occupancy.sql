-- Booked share of listing-days per area and month.
SELECT l.neighbourhood, CAST(date_trunc('month', c.date) AS DATE) AS month, count(*) AS listing_days,
  count(*) FILTER (WHERE c.available = 'f') AS booked_days,
  count(*) FILTER (WHERE c.available = 'f') / count(*) AS occupancy
FROM (SELECT DISTINCT * FROM calendar WHERE available IN ('t', 'f')) c JOIN listings l ON l.id = c.listing_id
GROUP BY 1, 2
