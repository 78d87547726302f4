WITH history AS (SELECT DISTINCT * FROM calendar_history),
offers AS (SELECT * FROM history WHERE available = 't' AND price IS NOT NULL),
pairs AS (
  SELECT l.neighbourhood, CAST(date_trunc('month', a.date) AS DATE) AS month, a.scraped_on,
    b.scraped_on AS previous_scrape, b.price AS earlier_price, a.price
  FROM offers a
  JOIN offers b ON b.listing_id = a.listing_id AND b.date = a.date
    AND b.scraped_on = (SELECT max(h.scraped_on) FROM history h WHERE h.scraped_on < a.scraped_on)
  JOIN listings l ON l.id = a.listing_id
)
SELECT neighbourhood, month, scraped_on, previous_scrape, count(*) AS nights,
  avg(earlier_price) AS price_before, avg(price) AS price_after,
  CASE WHEN avg(earlier_price) <> 0 THEN 100 * (avg(price) - avg(earlier_price)) / avg(earlier_price) END AS change_percent
FROM pairs
GROUP BY neighbourhood, month, scraped_on, previous_scrape
