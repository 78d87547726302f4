-- One row per polygon vertex, 0-based positions.
WITH p AS (
  SELECT neighbourhood, neighbourhood_group, CAST(pi - 1 AS INTEGER) AS polygon_no, geometry[pi] AS polygon
  FROM (SELECT *, generate_subscripts(geometry, 1) AS pi FROM neighbourhoods)
), r AS (
  SELECT neighbourhood, neighbourhood_group, polygon_no, CAST(ri - 1 AS INTEGER) AS ring_no, polygon[ri] AS ring
  FROM (SELECT *, generate_subscripts(polygon, 1) AS ri FROM p)
)
SELECT neighbourhood, neighbourhood_group, polygon_no, ring_no, CAST(vi - 1 AS INTEGER) AS vertex_no,
  ring[vi][1] AS longitude, ring[vi][2] AS latitude
FROM (SELECT *, generate_subscripts(ring, 1) AS vi FROM r)
