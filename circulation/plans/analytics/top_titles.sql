WITH lent AS (
    SELECT date_trunc('month', loan_date)::DATE AS loan_month,
           lower(rtrim(item_title, ' ')) AS item_title, lower(rtrim(author, ' ')) AS author,
           count(*) AS loan_count, count(DISTINCT member_id) AS borrowers
    FROM loans JOIN catalogue USING (item_id)
    GROUP BY 1, 2, 3
)
SELECT now.loan_month,
       rank() OVER (
           PARTITION BY now.loan_month ORDER BY now.loan_count DESC, now.item_title, now.author
       )::INT AS place,
       now.* EXCLUDE (loan_month), coalesce(before.loan_count, 0) AS previous_count
FROM lent now
LEFT JOIN lent before ON before.item_title = now.item_title AND before.author = now.author
                     AND before.loan_month + INTERVAL 1 MONTH = now.loan_month
QUALIFY place <= 10
