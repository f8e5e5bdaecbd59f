WITH keys AS (
    SELECT *, count(id_value) OVER (PARTITION BY target_table, id_value) AS n
    FROM {{dump_values}}
    WHERE kind = 'key'
)
SELECT seq, target_table, raw_text AS key_text,
       CASE WHEN raw_text IS NULL THEN 'missing' WHEN n = 0 THEN 'invalid'
            ELSE 'repeated' END AS problem,
       nullif(n, 0) AS holders
FROM keys
WHERE n <> 1
