SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'catalogue', count(*) FROM catalogue
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'overdue_fines', count(*) FROM overdue_fines
UNION ALL SELECT 'repayments', count(*) FROM repayments
