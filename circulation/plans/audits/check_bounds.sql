SELECT table_name, column_name, row_key, problem, measured
FROM {{stored_values}}
WHERE problem IS NOT NULL
