SELECT *,
       CASE WHEN loan_return_date IS NULL AND loan_due_date < DATE '2023-04-19'
            THEN (DATE '2023-04-19' - loan_due_date) * 0.1 ELSE 0 END::DECIMAL(12, 1) AS overdue_fee
FROM loans
