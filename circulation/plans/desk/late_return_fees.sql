SELECT loan_id, member_id, (loan_return_date - loan_due_date)::INT AS days_late,
       (days_late * 0.1)::DECIMAL(12, 1) AS fee
FROM loans
WHERE days_late > 0
