SELECT loan_id, fine_id, username, item_title, fines_outstanding FROM {{loans_with_fines}}
