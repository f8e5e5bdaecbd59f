SELECT loan_id, item_id, item_title, loan_due_date
FROM loans JOIN catalogue USING (item_id)
WHERE lower(rtrim(current_status, ' ')) = 'overdue' AND loan_due_date <= DATE '2023-04-24'
