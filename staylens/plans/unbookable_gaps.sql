WITH days AS (SELECT DISTINCT listing_id, date, available, minimum_nights, price FROM calendar),
open_days AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS run FROM days WHERE available = 't'),
gaps AS (
  SELECT listing_id, min(date) AS first_night, max(date) AS last_night, CAST(count(*) AS INTEGER) AS nights, min(minimum_nights) AS shortest_stay, sum(price) AS asked
  FROM open_days GROUP BY listing_id, run
)
SELECT listing_id, first_night, nights, shortest_stay, asked
FROM gaps g
WHERE EXISTS (SELECT 1 FROM days d WHERE d.listing_id = g.listing_id AND d.date = g.first_night - 1 AND d.available = 'f')
  AND EXISTS (SELECT 1 FROM days d WHERE d.listing_id = g.listing_id AND d.date = g.last_night + 1 AND d.available = 'f')
  AND NOT EXISTS (
    SELECT 1 FROM days d WHERE d.listing_id = g.listing_id AND d.date BETWEEN g.first_night AND g.last_night
      AND d.minimum_nights <= date_diff('day', d.date, g.last_night) + 1
  )
