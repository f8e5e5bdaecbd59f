SELECT seq, column_name, raw_text, converted, date_value, time_value, money_value
FROM {{dump_values}}
WHERE kind IN ('date', 'time', 'money') AND raw_text IS NOT NULL
