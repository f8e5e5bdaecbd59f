WITH labelled AS (
    SELECT strftime(loan_date, '%Y') AS y, coalesce(lower(rtrim(item_type, ' ')), 'UNKNOWN') AS t,
           coalesce(lower(rtrim(city, ' ')), 'UNKNOWN') AS c, loans.*
    FROM loans LEFT JOIN catalogue USING (item_id) LEFT JOIN members USING (member_id)
)
SELECT coalesce(y, 'ALL') AS loan_year, coalesce(t, 'ALL') AS item_type, coalesce(c, 'ALL') AS city,
       count(*) AS loan_count, count(DISTINCT member_id) AS borrowers,
       count(*) FILTER (loan_return_date > loan_due_date) AS late_returns
FROM labelled
GROUP BY CUBE (y, t, c)
HAVING loan_count > 0
