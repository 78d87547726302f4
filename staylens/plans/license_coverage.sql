-- Registration status of listings per area.
WITH l AS (SELECT neighbourhood, trim(license) AS lic FROM listings)
SELECT neighbourhood, count(*) AS listings,
  count(*) FILTER (WHERE lic IS NOT NULL AND lic <> '' AND lic <> 'Exempt') AS registered,
  count(*) FILTER (WHERE lic = 'Exempt') AS exempt,
  count(*) FILTER (WHERE lic IS NULL OR lic = '') AS missing,
  count(*) FILTER (WHERE lic IS NOT NULL AND lic <> '' AND lic <> 'Exempt') / count(*) AS registered_share
FROM l GROUP BY neighbourhood
