-- Label codes in code-point order of the distinct labels.
SELECT id,
  CAST(CASE WHEN neighbourhood IS NOT NULL THEN dense_rank() OVER (PARTITION BY neighbourhood IS NULL ORDER BY neighbourhood) - 1 END AS INTEGER) AS neighbourhood,
  CAST(CASE WHEN property_type IS NOT NULL THEN dense_rank() OVER (PARTITION BY property_type IS NULL ORDER BY property_type) - 1 END AS INTEGER) AS property_type,
  CAST(CASE WHEN room_type IS NOT NULL THEN dense_rank() OVER (PARTITION BY room_type IS NULL ORDER BY room_type) - 1 END AS INTEGER) AS room_type,
  CAST(CASE WHEN host_is_superhost IS NOT NULL THEN dense_rank() OVER (PARTITION BY host_is_superhost IS NULL ORDER BY host_is_superhost) - 1 END AS INTEGER) AS host_is_superhost
FROM listings
