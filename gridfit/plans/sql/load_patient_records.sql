SELECT * FROM {{patients_checked}} x
