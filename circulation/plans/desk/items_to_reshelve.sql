SELECT item_id, item_title, item_type, current_status
FROM catalogue
WHERE item_id IN (SELECT item_id FROM loan_changes WHERE loan_return_date IS NOT NULL)
