WITH p AS (SELECT DISTINCT ON (patient_id) * FROM patients),
l AS (UNPIVOT p ON age, sex, cp_type, blood_pressure, cholestrol, blood_sugar, ecg, max_heart_rate,
      exercise_angia, family_history, target INTO NAME column_name VALUE value),
n AS (SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS n_null FROM p
      UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL) FROM p
      UNION ALL SELECT 'cp_type', count(*) FILTER (WHERE cp_type IS NULL) FROM p
      UNION ALL SELECT 'blood_pressure', count(*) FILTER (WHERE blood_pressure IS NULL) FROM p
      UNION ALL SELECT 'cholestrol', count(*) FILTER (WHERE cholestrol IS NULL) FROM p
      UNION ALL SELECT 'blood_sugar', count(*) FILTER (WHERE blood_sugar IS NULL) FROM p
      UNION ALL SELECT 'ecg', count(*) FILTER (WHERE ecg IS NULL) FROM p
      UNION ALL SELECT 'max_heart_rate', count(*) FILTER (WHERE max_heart_rate IS NULL) FROM p
      UNION ALL SELECT 'exercise_angia', count(*) FILTER (WHERE exercise_angia IS NULL) FROM p
      UNION ALL SELECT 'family_history', count(*) FILTER (WHERE family_history IS NULL) FROM p
      UNION ALL SELECT 'target', count(*) FILTER (WHERE target IS NULL) FROM p)
SELECT n.column_name, min(l.value)::INTEGER AS min_value, max(l.value)::INTEGER AS max_value,
       count(DISTINCT l.value)::BIGINT AS n_distinct, sum(l.value)::BIGINT AS total, n.n_null::BIGINT AS n_null
FROM n LEFT JOIN l USING (column_name) GROUP BY n.column_name, n.n_null
