WITH calendar AS (
    SELECT unnest(generate_series(min(loan_date), max(loan_date), INTERVAL 1 DAY))::DATE AS on_date
    FROM loans
)
SELECT on_date, count(loan_id) AS no_of_loans
FROM calendar LEFT JOIN loans ON loan_date = on_date
GROUP BY on_date
