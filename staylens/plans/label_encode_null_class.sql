-- Label codes with a missing label coded as the text 'nan'.
SELECT id,
  CAST(dense_rank() OVER (ORDER BY coalesce(neighbourhood, 'nan')) - 1 AS INTEGER) AS neighbourhood,
  CAST(dense_rank() OVER (ORDER BY coalesce(property_type, 'nan')) - 1 AS INTEGER) AS property_type,
  CAST(dense_rank() OVER (ORDER BY coalesce(room_type, 'nan')) - 1 AS INTEGER) AS room_type,
  CAST(dense_rank() OVER (ORDER BY coalesce(host_is_superhost, 'nan')) - 1 AS INTEGER) AS host_is_superhost
FROM listings
