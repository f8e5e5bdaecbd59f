SELECT item_id, item_title, item_type, current_status FROM catalogue ANTI JOIN loans USING (item_id)
