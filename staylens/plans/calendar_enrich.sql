-- Distinct calendar days with listing price, capacity and area.
SELECT c.listing_id, c.date, c.available, c.price AS price_x, l.price AS price_y, l.accommodates, l.neighbourhood
FROM (SELECT DISTINCT * FROM calendar) c LEFT JOIN listings l ON l.id = c.listing_id
