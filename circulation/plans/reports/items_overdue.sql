SELECT item_title, total_overdue_fine, fines_outstanding,
       member_id, first_name, last_name, email, telephone
FROM {{loans_with_fines}}
WHERE lower(rtrim(current_status, ' ')) = 'overdue'
