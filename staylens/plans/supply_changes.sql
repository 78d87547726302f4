WITH seen AS (SELECT DISTINCT listing_id, scraped_on FROM calendar_history),
scrapes AS (SELECT scraped_on, lag(scraped_on) OVER (ORDER BY scraped_on) AS previous FROM (SELECT DISTINCT scraped_on FROM seen)),
states AS (
  SELECT c.listing_id, s.scraped_on,
    EXISTS (SELECT 1 FROM seen x WHERE x.listing_id = c.listing_id AND x.scraped_on = s.scraped_on) AS is_now,
    EXISTS (SELECT 1 FROM seen x WHERE x.listing_id = c.listing_id AND x.scraped_on = s.previous) AS was,
    EXISTS (SELECT 1 FROM seen x WHERE x.listing_id = c.listing_id AND x.scraped_on < s.scraped_on) AS ever
  FROM (SELECT DISTINCT listing_id FROM seen) c CROSS JOIN scrapes s
  WHERE s.previous IS NOT NULL
)
SELECT l.neighbourhood, scraped_on, count(*) FILTER (was) AS before, count(*) FILTER (is_now AND NOT ever) AS added,
  count(*) FILTER (is_now AND ever AND NOT was) AS returned, count(*) FILTER (was AND NOT is_now) AS gone, count(*) FILTER (is_now) AS present
FROM states LEFT JOIN listings l ON l.id = listing_id
WHERE is_now OR was
GROUP BY l.neighbourhood, scraped_on
