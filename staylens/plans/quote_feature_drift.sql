-- Difference between quote requests and priced listings per model feature.
WITH priced AS (
  SELECT * FROM listings WHERE price IS NOT NULL
),
features AS (
  SELECT unnest(['neighbourhood', 'property_type', 'room_type', 'host_is_superhost', 'minimum_nights', 'accommodates', 'review_scores_cleanliness', 'review_scores_location']) AS feature
),
l AS (
  SELECT unnest([{'feature': 'neighbourhood', 'label': neighbourhood, 'number': NULL::DOUBLE}, {'feature': 'property_type', 'label': property_type, 'number': NULL},
    {'feature': 'room_type', 'label': room_type, 'number': NULL}, {'feature': 'host_is_superhost', 'label': host_is_superhost, 'number': NULL},
    {'feature': 'minimum_nights', 'label': NULL, 'number': minimum_nights}, {'feature': 'accommodates', 'label': NULL, 'number': accommodates},
    {'feature': 'review_scores_cleanliness', 'label': NULL, 'number': review_scores_cleanliness}, {'feature': 'review_scores_location', 'label': NULL, 'number': review_scores_location}], recursive := true)
  FROM priced
),
q AS (
  SELECT unnest([{'feature': 'neighbourhood', 'label': neighbourhood, 'number': NULL::DOUBLE}, {'feature': 'property_type', 'label': property_type, 'number': NULL},
    {'feature': 'room_type', 'label': room_type, 'number': NULL}, {'feature': 'host_is_superhost', 'label': host_is_superhost, 'number': NULL},
    {'feature': 'minimum_nights', 'label': NULL, 'number': minimum_nights}, {'feature': 'accommodates', 'label': NULL, 'number': accommodates},
    {'feature': 'review_scores_cleanliness', 'label': NULL, 'number': review_scores_cleanliness}, {'feature': 'review_scores_location', 'label': NULL, 'number': review_scores_location}], recursive := true)
  FROM quote_requests
),
sides AS (
  SELECT feature,
    (SELECT count(*) FROM l WHERE l.feature = f.feature) AS all_l,
    (SELECT count(*) FROM q WHERE q.feature = f.feature) AS all_q,
    (SELECT count(coalesce(label, number::VARCHAR)) FROM l WHERE l.feature = f.feature) AS known_l,
    (SELECT count(coalesce(label, number::VARCHAR)) FROM q WHERE q.feature = f.feature) AS known_q
  FROM features f
),
vals AS (
  SELECT feature, label, number FROM l WHERE coalesce(label, number::VARCHAR) IS NOT NULL
  UNION
  SELECT feature, label, number FROM q WHERE coalesce(label, number::VARCHAR) IS NOT NULL
),
gaps AS (
  SELECT v.feature, v.label,
    abs((SELECT count(*) FROM l WHERE l.feature = v.feature AND (l.label = v.label OR l.number <= v.number)) / known_l
      - (SELECT count(*) FROM q WHERE q.feature = v.feature AND (q.label = v.label OR q.number <= v.number)) / known_q) AS gap
  FROM vals v JOIN sides USING (feature)
  WHERE known_l > 0 AND known_q > 0
)
SELECT feature,
  1 - known_l / nullif(all_l, 0) AS missing_listings,
  1 - known_q / nullif(all_q, 0) AS missing_requests,
  CASE WHEN feature IN ('neighbourhood', 'property_type', 'room_type', 'host_is_superhost')
    THEN (SELECT count(*) FROM q WHERE q.feature = s.feature AND label IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l WHERE l.feature = q.feature AND l.label = q.label)) / nullif(all_q, 0) END AS unseen,
  (SELECT CASE WHEN count(label) > 0 THEN sum(gap) / 2 ELSE max(gap) END FROM gaps WHERE gaps.feature = s.feature) AS difference
FROM sides s
