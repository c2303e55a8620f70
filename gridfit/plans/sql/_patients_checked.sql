SELECT *, CASE
  WHEN age IS NULL OR age NOT BETWEEN 1 AND 120 THEN 'age'
  WHEN sex IS NULL OR sex NOT BETWEEN 0 AND 1 THEN 'sex'
  WHEN cp_type IS NULL OR cp_type NOT BETWEEN 0 AND 3 THEN 'cp_type'
  WHEN blood_pressure IS NULL OR blood_pressure NOT BETWEEN 1 AND 300 THEN 'blood_pressure'
  WHEN cholestrol IS NULL OR cholestrol NOT BETWEEN 1 AND 1000 THEN 'cholestrol'
  WHEN blood_sugar IS NULL OR blood_sugar NOT BETWEEN 0 AND 1 THEN 'blood_sugar'
  WHEN ecg IS NULL OR ecg NOT BETWEEN 0 AND 2 THEN 'ecg'
  WHEN max_heart_rate IS NULL OR max_heart_rate NOT BETWEEN 1 AND 300 THEN 'max_heart_rate'
  WHEN exercise_angia IS NULL OR exercise_angia NOT BETWEEN 0 AND 1 THEN 'exercise_angia'
  WHEN family_history IS NULL OR family_history NOT BETWEEN 0 AND 5 THEN 'family_history'
  WHEN target IS NULL OR target NOT BETWEEN 0 AND 1 THEN 'target' END AS reason
FROM (SELECT DISTINCT ON (patient_id) * FROM patients)
