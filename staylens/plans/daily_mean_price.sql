-- Truncated mean price per day of available two-guest listings.
SELECT c.date, CAST(trunc(avg(c.price)) AS BIGINT) AS mean_price, count(*) AS rows, dayname(c.date) AS weekday
FROM (SELECT DISTINCT * FROM calendar WHERE available = 't') c
WHERE c.listing_id IN (SELECT id FROM listings WHERE accommodates = 2)
GROUP BY c.date
