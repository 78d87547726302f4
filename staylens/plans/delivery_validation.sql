-- Rows of a delivery that break each rule.
WITH l AS (
  SELECT DISTINCT * FROM listings
),
c AS (
  SELECT DISTINCT * FROM calendar
),
r AS (
  SELECT DISTINCT * FROM reviews
),
s AS (
  SELECT DISTINCT * FROM stays
),
dated AS (
  SELECT review_id, min(date) AS reviewed FROM reviews GROUP BY review_id
),
lf AS (
  SELECT coalesce(neighbourhood NOT IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL), false) AS area_unknown,
    NOT (coalesce(regexp_matches(latitude, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false) AND coalesce(regexp_matches(longitude, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$'), false)) AS place_unusable,
    coalesce(price <= 0, false) AS price_not_positive, coalesce(minimum_nights > maximum_nights, false) AS nights_order
  FROM l
),
cf AS (
  SELECT coalesce(listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL), false) AS listing_unknown,
    coalesce(price <= 0, false) AS price_not_positive, coalesce(minimum_nights > maximum_nights, false) AS nights_order
  FROM c
),
rf AS (
  SELECT coalesce(listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL), false) AS listing_unknown FROM r
),
sf AS (
  SELECT coalesce(listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL), false) AS listing_unknown,
    s.review_id IS NOT NULL AND dated.review_id IS NULL AS review_unknown,
    coalesce(check_in >= check_out, false) AS dates_order, coalesce(reviewed < check_out, false) AS review_early
  FROM s LEFT JOIN dated ON s.review_id = dated.review_id
)
SELECT 'listings' AS table_name, unnest(['area_unknown', 'place_unusable', 'price_not_positive', 'nights_order', 'any']) AS rule, count(*) AS checked,
  unnest([count_if(area_unknown), count_if(place_unusable), count_if(price_not_positive), count_if(nights_order), count_if(area_unknown OR place_unusable OR price_not_positive OR nights_order)]) AS failed FROM lf
UNION ALL
SELECT 'calendar', unnest(['listing_unknown', 'price_not_positive', 'nights_order', 'any']), count(*),
  unnest([count_if(listing_unknown), count_if(price_not_positive), count_if(nights_order), count_if(listing_unknown OR price_not_positive OR nights_order)]) FROM cf
UNION ALL
SELECT 'reviews', unnest(['listing_unknown', 'any']), count(*), unnest([count_if(listing_unknown), count_if(listing_unknown)]) FROM rf
UNION ALL
SELECT 'stays', unnest(['listing_unknown', 'review_unknown', 'dates_order', 'review_early', 'any']), count(*),
  unnest([count_if(listing_unknown), count_if(review_unknown), count_if(dates_order), count_if(review_early), count_if(listing_unknown OR review_unknown OR dates_order OR review_early)]) FROM sf
