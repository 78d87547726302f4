-- Response rate 0 and price 0 read as unknown.
SELECT id, nullif(host_response_rate, 0) AS host_response_rate, nullif(price, 0) AS price FROM listings
