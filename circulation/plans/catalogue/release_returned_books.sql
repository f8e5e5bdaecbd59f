WITH freed AS (
    SELECT item_id FROM {{books_out}} INTERSECT SELECT item_id FROM {{items_to_reshelve}}
)
SELECT c.item_id,
       CASE WHEN f.item_id IS NULL THEN current_status ELSE 'Available' END AS current_status,
       f.item_id IS NOT NULL AS released
FROM catalogue c LEFT JOIN freed f ON f.item_id = c.item_id
