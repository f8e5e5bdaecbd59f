SELECT seq, target_table, column_name FROM {{dump_values}} WHERE required AND raw_text IS NULL
