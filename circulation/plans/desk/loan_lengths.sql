SELECT loan_id, (loan_due_date - loan_date)::INT AS days_allowed,
       (loan_return_date - loan_date)::INT AS days_taken
FROM loans
