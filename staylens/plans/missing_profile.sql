-- Null count and share of every listing column.
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE name IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE description IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_id' AS column_name, count(*) FILTER (WHERE host_id IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_id IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_name' AS column_name, count(*) FILTER (WHERE host_name IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_name IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_since' AS column_name, count(*) FILTER (WHERE host_since IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_since IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_response_time' AS column_name, count(*) FILTER (WHERE host_response_time IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_response_time IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_response_rate' AS column_name, count(*) FILTER (WHERE host_response_rate IS NULL OR isnan(host_response_rate)) AS missing, 100.0 * count(*) FILTER (WHERE host_response_rate IS NULL OR isnan(host_response_rate)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_is_superhost' AS column_name, count(*) FILTER (WHERE host_is_superhost IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_is_superhost IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'host_listings_count' AS column_name, count(*) FILTER (WHERE host_listings_count IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE host_listings_count IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'neighbourhood' AS column_name, count(*) FILTER (WHERE neighbourhood IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE neighbourhood IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'neighbourhood_group' AS column_name, count(*) FILTER (WHERE neighbourhood_group IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE neighbourhood_group IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE latitude IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE longitude IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'property_type' AS column_name, count(*) FILTER (WHERE property_type IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE property_type IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'room_type' AS column_name, count(*) FILTER (WHERE room_type IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE room_type IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'accommodates' AS column_name, count(*) FILTER (WHERE accommodates IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE accommodates IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'bedrooms' AS column_name, count(*) FILTER (WHERE bedrooms IS NULL OR isnan(bedrooms)) AS missing, 100.0 * count(*) FILTER (WHERE bedrooms IS NULL OR isnan(bedrooms)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'amenities' AS column_name, count(*) FILTER (WHERE amenities IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE amenities IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing, 100.0 * count(*) FILTER (WHERE price IS NULL OR isnan(price)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'minimum_nights' AS column_name, count(*) FILTER (WHERE minimum_nights IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE minimum_nights IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'maximum_nights' AS column_name, count(*) FILTER (WHERE maximum_nights IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE maximum_nights IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'number_of_reviews' AS column_name, count(*) FILTER (WHERE number_of_reviews IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE number_of_reviews IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_rating' AS column_name, count(*) FILTER (WHERE review_scores_rating IS NULL OR isnan(review_scores_rating)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_rating IS NULL OR isnan(review_scores_rating)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_accuracy' AS column_name, count(*) FILTER (WHERE review_scores_accuracy IS NULL OR isnan(review_scores_accuracy)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_accuracy IS NULL OR isnan(review_scores_accuracy)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_cleanliness' AS column_name, count(*) FILTER (WHERE review_scores_cleanliness IS NULL OR isnan(review_scores_cleanliness)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_cleanliness IS NULL OR isnan(review_scores_cleanliness)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_checkin' AS column_name, count(*) FILTER (WHERE review_scores_checkin IS NULL OR isnan(review_scores_checkin)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_checkin IS NULL OR isnan(review_scores_checkin)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_communication' AS column_name, count(*) FILTER (WHERE review_scores_communication IS NULL OR isnan(review_scores_communication)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_communication IS NULL OR isnan(review_scores_communication)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_location' AS column_name, count(*) FILTER (WHERE review_scores_location IS NULL OR isnan(review_scores_location)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_location IS NULL OR isnan(review_scores_location)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'review_scores_value' AS column_name, count(*) FILTER (WHERE review_scores_value IS NULL OR isnan(review_scores_value)) AS missing, 100.0 * count(*) FILTER (WHERE review_scores_value IS NULL OR isnan(review_scores_value)) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'license' AS column_name, count(*) FILTER (WHERE license IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE license IS NULL) / count(*) AS percent FROM listings
UNION ALL
  SELECT 'last_scraped' AS column_name, count(*) FILTER (WHERE last_scraped IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE last_scraped IS NULL) / count(*) AS percent FROM listings
