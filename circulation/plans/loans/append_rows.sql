SELECT * FROM loans
UNION ALL
SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + rank() OVER (ORDER BY seq),
       member_id, item_id, loan_date, loan_due_date, loan_return_date
FROM {{checked_intake}}
WHERE reasons IS NULL
