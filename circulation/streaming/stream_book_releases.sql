SELECT loan_id, item_id, loan_return_date
FROM loan_changes SEMI JOIN {{books_out}} USING (item_id)
WHERE loan_return_date IS NOT NULL
