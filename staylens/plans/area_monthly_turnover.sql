WITH nights AS (
  SELECT s.stay, l.neighbourhood, l.price,
    CAST(unnest(generate_series(s.check_in, s.check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM (SELECT *, row_number() OVER () AS stay FROM (SELECT DISTINCT * FROM stays)) s
  JOIN listings l ON l.id = s.listing_id
  WHERE s.check_in < s.check_out
)
SELECT neighbourhood, CAST(date_trunc('month', night) AS DATE) AS month,
  count(DISTINCT stay) AS stays, count(*) AS nights, count(price) AS priced_nights, sum(price) AS turnover
FROM nights
GROUP BY 1, 2
