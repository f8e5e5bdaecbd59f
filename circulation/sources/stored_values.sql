-- One row per stored row and column, with the value as text and what is declared for it.
WITH cells AS (
    SELECT 'members' AS target_table, member_id AS row_key, to_json(m) AS cell
    FROM (SELECT * REPLACE (hex(password_hash) AS password_hash) FROM members) m
    UNION ALL SELECT 'catalogue', item_id, to_json(c) FROM catalogue c
    UNION ALL SELECT 'loans', loan_id, to_json(l) FROM loans l
    UNION ALL SELECT 'overdue_fines', fine_id::BIGINT, to_json(f)
              FROM (SELECT COLUMNS(*)::VARCHAR FROM overdue_fines) f
    UNION ALL SELECT 'repayments', repayment_id::BIGINT, to_json(r)
              FROM (SELECT COLUMNS(*)::VARCHAR FROM repayments) r
)
SELECT target_table AS table_name, column_name, row_key, kind, required,
       json_extract_string(cell, '$.' || column_name) AS value,
       CASE kind
           WHEN 'text' THEN length(regexp_replace(value, '[\x{10000}-\x{10FFFF}]', '..', 'g'))
           WHEN 'digest' THEN length(value) // 2
           WHEN 'money' THEN try_cast(value AS DECIMAL(19, 4))
       END::DECIMAL(19, 4) AS measured,
       CASE WHEN kind = 'text' AND measured > width THEN 'width'
            WHEN kind = 'digest' AND measured <> 64 THEN 'digest'
            WHEN kind = 'money' AND target_table = 'overdue_fines'
                 AND measured NOT BETWEEN -214748.3648 AND 214748.3647 THEN 'range'
            WHEN kind = 'money'
                 AND measured NOT BETWEEN -922337203685477.5808 AND 922337203685477.5807
            THEN 'range'
       END AS problem
FROM cells JOIN {{declared_columns}} USING (target_table)
