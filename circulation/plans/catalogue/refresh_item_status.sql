SELECT item_id, current_status AS old_status,
       CASE WHEN min(loan_due_date) < DATE '2023-04-19' THEN 'Overdue'
            WHEN count(loan_id) > 0 THEN 'On Loan' ELSE 'Available' END AS new_status,
       count(loan_id) AS open_loans
FROM catalogue LEFT JOIN {{open_loans}} USING (item_id)
GROUP BY item_id, current_status
HAVING lower(rtrim(current_status, ' ')) NOT IN ('lost/removed', lower(new_status))
