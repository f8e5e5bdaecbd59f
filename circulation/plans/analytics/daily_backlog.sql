WITH calendar AS (
    SELECT unnest(generate_series(min(loan_date), DATE '2023-04-19', INTERVAL 1 DAY))::DATE
               AS on_date
    FROM loans
)
SELECT on_date,
       (SELECT count(*) FROM loans WHERE loan_date = on_date) AS loans_made,
       count(loan_id) AS loans_out,
       count(*) FILTER (loan_due_date < on_date) AS loans_overdue,
       sum(greatest(on_date - loan_due_date, 0) * 0.1) AS fees
FROM calendar
LEFT JOIN loans ON loan_date <= on_date AND on_date < coalesce(loan_return_date, DATE 'infinity')
GROUP BY on_date
