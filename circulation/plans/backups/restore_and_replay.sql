WITH replayed AS (SELECT * FROM loan_changes WHERE changed_at < TIMESTAMP '2023-05-05'),
recovered AS (
    SELECT DISTINCT ON (loan_id) * EXCLUDE (seq, changed_at)
    FROM (FROM loans UNION ALL BY NAME FROM replayed)
    ORDER BY seq DESC NULLS LAST
)
SELECT recovered.*,
       CASE WHEN item_id IN (SELECT item_id FROM {{books_out}})
             AND item_id IN (SELECT item_id FROM replayed WHERE loan_return_date IS NOT NULL)
            THEN 'Available' ELSE current_status END AS current_status
FROM recovered LEFT JOIN catalogue USING (item_id)
