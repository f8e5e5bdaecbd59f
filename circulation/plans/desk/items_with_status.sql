SELECT item_id, item_title, item_type, current_status
FROM catalogue
WHERE lower(rtrim(current_status, ' ')) = 'overdue'
