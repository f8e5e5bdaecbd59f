SELECT member_id, email, telephone, count(*) AS due_loans, min(loan_due_date) AS first_due_date,
       first(item_title ORDER BY loan_due_date, loan_id) AS first_title
FROM loans JOIN catalogue USING (item_id) JOIN members USING (member_id)
WHERE loan_return_date IS NULL
  AND loan_due_date BETWEEN DATE '2023-04-19' AND DATE '2023-04-24'
  AND lower(rtrim(current_status, ' ')) IN ('on loan', 'overdue')
GROUP BY ALL
