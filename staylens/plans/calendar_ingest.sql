-- Distinct calendar rows with their month.
SELECT listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights,
  CAST(date_trunc('month', date) AS DATE) AS month
FROM (SELECT DISTINCT * FROM calendar)
