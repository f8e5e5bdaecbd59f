WITH overdue AS (
    SELECT *, DATE '2023-04-19' - loan_due_date AS age FROM {{overdue_fee}} WHERE overdue_fee > 0
)
SELECT coalesce(lower(rtrim(item_type, ' ')), 'UNKNOWN') AS item_type,
       CASE WHEN age <= 7 THEN '1-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       count(*) AS loan_count, count(DISTINCT member_id) AS member_count, sum(overdue_fee) AS fees
FROM overdue LEFT JOIN catalogue USING (item_id)
GROUP BY 1, 2
