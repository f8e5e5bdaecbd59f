SELECT item_id, item_title, item_type, current_status
FROM catalogue
WHERE lower(rtrim(item_type, ' ')) = 'book'
  AND lower(rtrim(current_status, ' ')) IN ('on loan', 'overdue')
