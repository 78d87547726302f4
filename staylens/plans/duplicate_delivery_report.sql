-- Copies and conflicting keys in the calendar and review feeds.
SELECT 'calendar' AS table_name, (SELECT count(*) FROM calendar) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar)) AS distinct_rows,
  (SELECT count(*) FROM calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar)) AS extra_copies,
  (SELECT count(*) FROM (SELECT listing_id, date FROM (SELECT DISTINCT * FROM calendar) GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM reviews),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)),
  (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)),
  (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1 HAVING count(*) > 1))
