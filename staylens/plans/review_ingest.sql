-- Distinct reviews.
SELECT DISTINCT review_id, listing_id, date, reviewer_id, reviewer_name, comments FROM reviews
