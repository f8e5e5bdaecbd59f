SELECT *, (DATE '2023-04-19' - loan_due_date)::INT AS days_overdue,
       TIMESTAMP '2023-04-19 12:00:00' AS issued_at
FROM {{open_loans}}
WHERE days_overdue > 0
