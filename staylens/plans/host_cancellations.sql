WITH notes AS (
  SELECT l.host_id, TRY_CAST(nullif(regexp_extract(r.comments,
    '(?i)\bthe\s+reservation\s+was\s+cancelled\s+by\s+the\s+host\s+([0-9]+)\s+days?\s+before\s+arrival\b', 1), '') AS BIGINT) AS notice
  FROM (SELECT DISTINCT review_id, listing_id, comments FROM reviews) r JOIN listings l ON l.id = r.listing_id
)
SELECT host_id, count(*) AS reviews, count(notice) AS cancellations, count(notice) / count(*) AS share, avg(notice) AS mean_notice, min(notice) AS shortest_notice
FROM notes
GROUP BY host_id
