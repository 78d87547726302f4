-- Mean open-day price per area and month, and its ratio to the area's mean over the year.
WITH cal AS (SELECT DISTINCT * FROM calendar),
per AS (
  SELECT l.neighbourhood, CAST(date_trunc('month', c.date) AS DATE) AS month,
    count(*) AS open_days, sum(c.price) AS price_sum
  FROM cal c JOIN listings l ON l.id = c.listing_id
  WHERE c.available = 't' AND c.price IS NOT NULL
  GROUP BY 1, 2
)
SELECT neighbourhood, month, open_days, price_sum / open_days AS mean_price,
  (price_sum / open_days)
    / (sum(price_sum) OVER (PARTITION BY neighbourhood) / sum(open_days) OVER (PARTITION BY neighbourhood)) AS price_index
FROM per
