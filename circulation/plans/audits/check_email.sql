WITH addresses(table_name, row_key, email) AS (
    SELECT 'members', member_id, email FROM members
    UNION ALL SELECT 'member_requests', seq, email FROM member_requests
    UNION ALL SELECT 'member_patches', seq, email FROM member_patches
)
SELECT * FROM addresses WHERE NOT regexp_full_match(email, '(?s).+@.+\..+')
