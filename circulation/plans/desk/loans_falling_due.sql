SELECT loan_id, member_id, item_id, loan_due_date
FROM loans
WHERE loan_return_date IS NULL AND loan_due_date BETWEEN DATE '2023-04-20' AND DATE '2023-05-03'
