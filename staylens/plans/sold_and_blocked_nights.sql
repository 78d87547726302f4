WITH past AS (
  SELECT DISTINCT listing_id, date, scraped_on, available FROM calendar_history
  WHERE date < (SELECT max(scraped_on) FROM calendar_history) AND scraped_on <= date
),
latest AS (SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_on DESC) = 1),
nights AS (
  SELECT l.neighbourhood, CAST(date_trunc('month', n.date) AS DATE) AS month, n.available = 'f' AS closed,
    EXISTS (SELECT 1 FROM stays s WHERE s.listing_id = n.listing_id AND s.check_in <= n.date AND n.date < s.check_out) AS sold
  FROM latest n JOIN listings l ON l.id = n.listing_id
  WHERE n.available IS NOT NULL
)
SELECT neighbourhood, month, count(*) AS nights, count(*) FILTER (closed AND sold) AS sold_closed, count(*) FILTER (closed AND NOT sold) AS blocked,
  count(*) FILTER (NOT closed AND sold) AS sold_open, count(*) FILTER (NOT closed AND NOT sold) AS unsold,
  count(*) FILTER (sold) / nullif(count(*) FILTER (sold OR NOT closed), 0) AS occupancy
FROM nights
GROUP BY neighbourhood, month
