SELECT loan_id, member_id, item_id, item_title, loan_date, loan_due_date,
       total_overdue_fine, fines_outstanding
FROM {{loans_with_fines}}
