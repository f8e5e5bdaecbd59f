SELECT item_id, item_title, year_of_publication FROM catalogue ORDER BY 3 DESC, 2, 1
