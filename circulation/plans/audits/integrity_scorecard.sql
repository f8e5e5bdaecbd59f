WITH cells AS MATERIALIZED {{stored_values}},
broken(table_name, rule_name, row_key) AS (
    SELECT table_name, 'primary_key', row_key FROM cells WHERE kind = 'key'
    QUALIFY count(row_key) OVER (PARTITION BY table_name, row_key) <> 1
    UNION ALL SELECT table_name, 'required', row_key FROM cells WHERE required AND value IS NULL
    UNION ALL SELECT table_name, 'bounds', row_key FROM cells WHERE problem IS NOT NULL
    UNION ALL SELECT 'members', 'unique', member_id FROM {{check_unique}}
    UNION ALL SELECT table_name, 'unique', row_key FROM {{check_unique_when_present}}
    UNION ALL SELECT table_name, 'foreign_key', row_key FROM {{check_foreign_key}}
    UNION ALL SELECT table_name, 'email', row_key FROM {{check_email}} WHERE table_name = 'members'
),
card AS (
    SELECT table_name, row_count AS rows_checked, unnest(
        ['primary_key', 'required', 'unique', 'foreign_key', 'email', 'bounds', 'any']
    ) AS rule_name
    FROM {{table_sizes}}
)
SELECT c.table_name, c.rule_name, rows_checked,
       count(DISTINCT row_key) AS rows_failed, min(row_key) AS first_row_key
FROM card c
LEFT JOIN broken b ON b.table_name = c.table_name AND c.rule_name IN (b.rule_name, 'any')
GROUP BY ALL
