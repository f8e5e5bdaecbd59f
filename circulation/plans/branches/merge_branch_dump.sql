WITH loaded AS MATERIALIZED (SELECT * EXCLUDE (reason) FROM {{checked_lines}} WHERE reason IS NULL),
taken AS (
    SELECT * FROM loaded
    WHERE username IN (SELECT lower(rtrim(username, ' ')) FROM members)
       OR email IN (SELECT lower(rtrim(email, ' ')) FROM members)
       OR isbn_no IN (SELECT lower(rtrim(isbn_no, ' ')) FROM catalogue)
),
children AS (
    SELECT * FROM loaded
    WHERE member_id IN (SELECT id FROM taken WHERE target_table = 'members')
       OR item_id IN (SELECT id FROM taken WHERE target_table = 'catalogue')
),
decided AS (
    SELECT *,
           CASE WHEN seq IN (SELECT seq FROM taken) THEN 'taken'
                WHEN seq IN (SELECT seq FROM children)
                  OR fine_id IN (SELECT id FROM children WHERE target_table = 'overdue_fines')
                THEN 'parent_rejected' END AS reason
    FROM loaded
),
highest(target_table, highest_id) AS (
    SELECT 'members', max(member_id) FROM members
    UNION ALL SELECT 'catalogue', max(item_id) FROM catalogue
    UNION ALL SELECT 'loans', max(loan_id) FROM loans
    UNION ALL SELECT 'overdue_fines', max(fine_id) FROM overdue_fines
    UNION ALL SELECT 'repayments', max(repayment_id) FROM repayments
),
numbered AS (
    SELECT *,
           coalesce(highest_id, 0) + rank() OVER (PARTITION BY target_table ORDER BY seq) AS new_id
    FROM decided JOIN highest USING (target_table)
    WHERE reason IS NULL
)
SELECT d.seq, d.target_table, d.id AS old_id, own.new_id, m.new_id AS new_member_id,
       i.new_id AS new_item_id, f.new_id AS new_fine_id, d.reason
FROM decided d
LEFT JOIN numbered own ON own.seq = d.seq
LEFT JOIN numbered m ON m.target_table = 'members' AND m.id = own.member_id
LEFT JOIN numbered i ON i.target_table = 'catalogue' AND i.id = own.item_id
LEFT JOIN numbered f ON f.target_table = 'overdue_fines' AND f.id = own.fine_id
