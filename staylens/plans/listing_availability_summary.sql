-- Open and closed days, next open day and mean open price per listing.
SELECT listing_id,
  count(*) FILTER (WHERE available = 't') AS open_days,
  count(*) FILTER (WHERE available = 'f') AS closed_days,
  min(date) FILTER (WHERE available = 't') AS next_open,
  avg(price) FILTER (WHERE available = 't') AS mean_open_price
FROM (SELECT DISTINCT * FROM calendar) GROUP BY listing_id
