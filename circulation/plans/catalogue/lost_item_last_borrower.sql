WITH lost AS (
    SELECT *, coalesce(date_lost_or_removed, DATE '2023-04-19') AS gone
    FROM catalogue
    WHERE lower(rtrim(current_status, ' ')) = 'lost/removed'
)
SELECT DISTINCT ON (lost.item_id) lost.item_id, date_lost_or_removed, loan_id, member_id, loan_date,
       CASE WHEN loan_id IS NOT NULL THEN coalesce(loan_return_date > gone, true) END AS still_out
FROM lost LEFT JOIN loans ON loans.item_id = lost.item_id AND loan_date <= gone
ORDER BY loan_date DESC, loan_id DESC
