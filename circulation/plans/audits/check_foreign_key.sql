SELECT 'loans' AS table_name, 'member_id' AS column_name,
       loan_id AS row_key, member_id AS missing_id
FROM loans ANTI JOIN members USING (member_id)
UNION ALL
SELECT 'loans', 'item_id', loan_id, item_id FROM loans ANTI JOIN catalogue USING (item_id)
UNION ALL
SELECT 'overdue_fines', 'member_id', fine_id, member_id
FROM overdue_fines ANTI JOIN members USING (member_id)
UNION ALL
SELECT 'repayments', 'fine_id', repayment_id, fine_id
FROM repayments ANTI JOIN overdue_fines USING (fine_id)
