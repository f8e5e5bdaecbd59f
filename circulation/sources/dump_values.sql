-- One row per well-formed line and column of its table: the text and what it converts to.
WITH texts AS MATERIALIZED (
    SELECT * EXCLUDE (payload), json_extract_string(payload, '$.' || column_name) AS raw_text
    FROM {{dump_lines}} JOIN {{declared_columns}} USING (target_table)
)
SELECT *,
       CASE WHEN kind IN ('key', 'id') AND regexp_full_match(raw_text, ' *[0-9]{1,18} *')
            THEN try_cast(raw_text AS BIGINT) END AS id_value,
       CASE WHEN kind = 'date' AND NOT starts_with(replace(raw_text, ' ', ''), '0000')
             AND regexp_full_match(replace(raw_text, ' ', ''), '\d{4}(-\d\d?-\d\d?)?')
            THEN try_strptime(replace(raw_text, ' ', ''), ['%Y-%m-%d', '%Y'])::DATE
       END AS date_value,
       CASE WHEN kind = 'time' AND NOT starts_with(trim(raw_text), '0000')
             AND regexp_full_match(raw_text,
                                   ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){1,2})? *')
            THEN try_cast(raw_text AS TIMESTAMP) END AS time_value,
       CASE WHEN kind = 'money' AND regexp_full_match(raw_text, ' *-?\d{1,14}(\.\d+)? *')
            THEN try_cast(raw_text AS DECIMAL(19, 4)) END AS money_value,
       kind = 'text' OR (kind = 'digest' AND regexp_full_match(raw_text, '([0-9a-fA-F]{2})+'))
           OR id_value IS NOT NULL OR date_value IS NOT NULL
           OR time_value IS NOT NULL OR money_value IS NOT NULL AS converted,
       length(regexp_replace(raw_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > width
           OR (kind = 'digest' AND length(raw_text) <> 128)
           OR (target_table = 'overdue_fines'
               AND money_value NOT BETWEEN -214748.3648 AND 214748.3647) AS out_of_bounds
FROM texts
