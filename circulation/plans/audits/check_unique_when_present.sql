WITH present(table_name, column_name, row_key, bad_value) AS (
    SELECT 'members', 'email', member_id, email FROM members WHERE email IS NOT NULL
    UNION ALL
    SELECT 'catalogue', 'isbn_no', item_id, isbn_no FROM catalogue WHERE isbn_no IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY table_name, lower(rtrim(bad_value, ' '))) AS holders
FROM present
QUALIFY holders > 1
