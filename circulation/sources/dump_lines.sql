-- The lines that name a stored table and hold a complete JSON object.
SELECT *
FROM branch_dump
WHERE target_table IN ('members', 'catalogue', 'loans', 'overdue_fines', 'repayments')
  AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
