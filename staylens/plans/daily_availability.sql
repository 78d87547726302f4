-- Listings open per day with the weekday name.
SELECT date, count(DISTINCT listing_id) AS available, dayname(date) AS weekday
FROM calendar WHERE available = 't' GROUP BY date
