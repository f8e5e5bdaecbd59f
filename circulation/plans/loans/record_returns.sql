WITH scans AS (SELECT DISTINCT ON (item_id) * FROM loan_returns ORDER BY seq DESC)
SELECT l.loan_id, item_id,
       if(s.seq IS NULL, l.loan_return_date, s.loan_return_date) AS loan_return_date,
       s.seq IS NOT NULL AS changed,
       CASE WHEN s.loan_return_date IS NOT NULL AND item_id IN (SELECT item_id FROM {{books_out}})
            THEN 'Available' ELSE current_status END AS current_status
FROM loans l LEFT JOIN scans s USING (item_id) LEFT JOIN catalogue USING (item_id)
