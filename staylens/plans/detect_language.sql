-- Best-matching language per distinct review.
WITH r AS (SELECT DISTINCT review_id, listing_id, comments FROM reviews),
toks AS (SELECT review_id, list_transform(regexp_extract_all(comments, '\p{L}+'), lambda x: lower(x)) AS tk FROM r),
prof AS (SELECT DISTINCT language, word, weight FROM language_profiles),
scored AS (
  SELECT t.review_id, p.language, sum(p.weight) AS score
  FROM (SELECT review_id, unnest(tk) AS word FROM toks) t JOIN prof p ON p.word = t.word
  GROUP BY 1, 2 HAVING sum(p.weight) > 0
),
best AS (
  SELECT review_id, language, score FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY score DESC, language) AS rn FROM scored
  ) WHERE rn = 1
),
langs AS (
  SELECT r.review_id, coalesce(b.language, 'und') AS language, CAST(coalesce(b.score, 0) AS BIGINT) AS score
  FROM r LEFT JOIN best b ON b.review_id = r.review_id
)
SELECT review_id, language, score FROM langs
