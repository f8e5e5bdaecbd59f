SELECT loan_id,
       CASE WHEN loan_return_date > loan_due_date THEN 'returned late'
            WHEN loan_return_date IS NOT NULL THEN 'returned'
            WHEN loan_due_date < DATE '2023-04-19' THEN 'overdue' ELSE 'out' END AS state
FROM loans
