SELECT row_id, features, label, weight, grp, reason IS NULL AS usable, reason FROM (
  SELECT *, CASE WHEN features IS NULL THEN 'NULL_FEATURES' WHEN len(features) <> 4 THEN 'BAD_ARITY'
    WHEN NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'NON_FINITE_FEATURE'
    WHEN label IS NULL THEN 'NULL_LABEL' WHEN NOT isfinite(label) THEN 'NON_FINITE_LABEL' END AS reason
  FROM (SELECT DISTINCT ON (row_id) * FROM points))
