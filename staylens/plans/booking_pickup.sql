WITH history AS (SELECT DISTINCT * FROM calendar_history),
scrapes AS (SELECT scraped_on, lag(scraped_on) OVER (ORDER BY scraped_on) AS previous FROM (SELECT DISTINCT scraped_on FROM history)),
pairs AS (
  SELECT l.neighbourhood, CAST(date_trunc('month', a.date) AS DATE) AS month, a.scraped_on, b.available AS was, a.available AS is_now
  FROM history a
  JOIN scrapes s ON s.scraped_on = a.scraped_on
  JOIN history b ON b.listing_id = a.listing_id AND b.date = a.date AND b.scraped_on = s.previous
  JOIN listings l ON l.id = a.listing_id
  WHERE a.available IN ('t', 'f') AND b.available IN ('t', 'f')
)
SELECT neighbourhood, month, scraped_on, count(*) AS nights, count(*) FILTER (was = 't') AS open_before,
  count(*) FILTER (was = 't' AND is_now = 'f') AS booked, count(*) FILTER (was = 'f' AND is_now = 't') AS reopened,
  count(*) FILTER (was = 't' AND is_now = 'f') / nullif(count(*) FILTER (was = 't'), 0) AS pickup
FROM pairs
GROUP BY neighbourhood, month, scraped_on
