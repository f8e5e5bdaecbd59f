SELECT item_id, item_title, item_type, current_status
FROM catalogue
WHERE regexp_full_match(lower(item_title), '(?s)the .+ of .*')
