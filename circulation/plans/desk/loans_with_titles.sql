SELECT loan_id, member_id, item_id, loan_due_date, item_title FROM loans NATURAL JOIN catalogue
