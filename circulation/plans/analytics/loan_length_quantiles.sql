SELECT lower(rtrim(item_type, ' ')) AS item_type, year(loan_date)::INT AS loan_year,
       count(*) AS loan_count,
       quantile_disc(loan_return_date - loan_date, 0.5)::INT AS p50_days,
       quantile_disc(loan_return_date - loan_date, 0.9)::INT AS p90_days,
       quantile_disc(loan_return_date - loan_date, 0.99)::INT AS p99_days
FROM loans JOIN catalogue USING (item_id)
WHERE loan_return_date >= loan_date
GROUP BY 1, 2
