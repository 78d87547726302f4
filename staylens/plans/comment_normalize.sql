-- Review text without markup breaks and collapsed white space.
WITH r AS (SELECT DISTINCT review_id, comments FROM reviews),
c AS (
  SELECT review_id,
    NULLIF(trim(regexp_replace(regexp_replace(comments, '<[bB][rR] ?/>', ' ', 'g'), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS clean_text
  FROM r
)
SELECT review_id, clean_text, CAST(coalesce(length(clean_text), 0) AS INTEGER) AS chars FROM c
