WITH priced AS (SELECT * FROM listings WHERE price IS NOT NULL)
SELECT a.id, a.price, count(*) - 1 AS comparables, count(*) FILTER (b.price < a.price) AS cheaper, count(*) FILTER (b.price > a.price) AS dearer,
  median(b.price) AS median_price, a.price / nullif(median(b.price), 0) AS ratio
FROM priced a JOIN priced b ON b.neighbourhood = a.neighbourhood AND b.room_type = a.room_type AND b.accommodates = a.accommodates
GROUP BY a.id, a.price
