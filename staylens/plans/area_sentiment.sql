-- Mean compound and negative share of English reviews per area.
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
),
en AS (SELECT t.review_id, t.tk FROM toks t JOIN langs l ON l.review_id = t.review_id AND l.language = 'en'),
pos AS (SELECT review_id, tk, generate_subscripts(tk, 1) AS i FROM en),
tokv AS (
  SELECT p.review_id,
    CASE WHEN list_has_any(p.tk[greatest(p.i - 3, 1):p.i - 1], ['not', 'no', 'never']) THEN x.valence * -0.74 ELSE x.valence END AS v
  FROM pos p LEFT JOIN lexicon x ON x.word = p.tk[p.i]
),
sums AS (
  SELECT review_id, coalesce(sum(v), 0) AS s,
    coalesce(sum(v + 1) FILTER (WHERE v > 0), 0) AS p,
    coalesce(sum(1 - v) FILTER (WHERE v < 0), 0) AS n,
    count(*) FILTER (WHERE v IS NULL OR v = 0) AS u
  FROM tokv GROUP BY review_id
),
sentiment AS (
  SELECT e.review_id,
    coalesce(round(s.n / nullif(s.p + s.n + s.u, 0), 3), 0) AS neg,
    coalesce(round(s.u / nullif(s.p + s.n + s.u, 0), 3), 0) AS neu,
    coalesce(round(s.p / nullif(s.p + s.n + s.u, 0), 3), 0) AS pos,
    coalesce(s.s / sqrt(s.s * s.s + 15), 0) AS compound
  FROM en e LEFT JOIN sums s ON s.review_id = e.review_id
)
SELECT l.neighbourhood, count(*) AS reviews, avg(s.compound) AS mean_compound,
  avg(CASE WHEN s.compound < -0.05 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM sentiment s JOIN r ON r.review_id = s.review_id JOIN listings l ON l.id = r.listing_id
GROUP BY l.neighbourhood
