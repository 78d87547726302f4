-- Registration numbers of two or more listings, all pairs compared.
WITH numbered AS (
  SELECT id, host_id, neighbourhood, upper(regexp_replace(license, '^\s+|\s+$', '', 'g')) AS license,
    radians(CAST(NULLIF(regexp_extract(latitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS lat,
    radians(CAST(NULLIF(regexp_extract(longitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS lon
  FROM listings
),
shared AS (
  SELECT license, count(*) AS listings, count(DISTINCT host_id) AS hosts, count(DISTINCT neighbourhood) AS areas
  FROM numbered WHERE license NOT IN ('', 'EXEMPT') GROUP BY license HAVING count(*) > 1
),
spreads AS (
  SELECT a.license, max(2 * 6371e0 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS spread_km
  FROM numbered a JOIN numbered b ON a.license = b.license AND a.id <> b.id
  GROUP BY a.license
)
SELECT license, listings, hosts, areas, spread_km FROM shared LEFT JOIN spreads USING (license)
