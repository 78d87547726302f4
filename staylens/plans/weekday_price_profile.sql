-- Mean open-day price by weekday.
SELECT dayname(date) AS weekday, count(*) AS days, avg(price) AS mean_price
FROM (SELECT DISTINCT * FROM calendar WHERE available = 't' AND price IS NOT NULL) GROUP BY 1
