SELECT * FROM (SELECT DISTINCT ON (row_id) * FROM points)
WHERE features IS NOT NULL AND len(features) = 4
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
  AND label IS NOT NULL AND isfinite(label)
