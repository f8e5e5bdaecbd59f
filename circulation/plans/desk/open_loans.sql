SELECT loan_id, member_id, item_id, loan_due_date FROM loans WHERE loan_return_date IS NULL
