-- Days are numbered from 0 to 364. Every item is taken to be out on days -1 and 365.
WITH busy AS (
    SELECT item_id, unnest(range(
        greatest(loan_date - DATE '2022-04-20', 0),
        least(coalesce(loan_return_date - DATE '2022-04-20', 365), 365)
    )) AS day
    FROM loans
    UNION SELECT item_id, unnest([-1, 365]) FROM catalogue
),
gaps AS (
    SELECT item_id, day - lag(day) OVER (PARTITION BY item_id ORDER BY day) - 1 AS idle FROM busy
),
usage AS (SELECT item_id, count(*) - 2 AS days_out, max(idle) AS longest_idle FROM gaps GROUP BY 1)
SELECT item_id, days_out::INT AS days_out, longest_idle::INT AS longest_idle,
       count(*) FILTER (loan_date BETWEEN DATE '2022-04-20' AND DATE '2023-04-19') AS loans_made,
       max(loan_date) AS last_loan_date
FROM catalogue JOIN usage USING (item_id) LEFT JOIN loans USING (item_id)
GROUP BY ALL
