WITH labelled AS (
    SELECT strftime(repayment_date, '%Y-%m') AS month,
           lower(rtrim(repayment_method, ' ')) AS method, amount_repaid AS amount
    FROM repayments
)
SELECT coalesce(month, 'ALL') AS pay_month, coalesce(method, 'ALL') AS pay_method,
       count(*) AS payments,
       coalesce(sum(greatest(amount, 0)), 0) AS taken,
       coalesce(sum(greatest(-amount, 0)), 0) AS refunded,
       coalesce(sum(amount), 0) AS net
FROM labelled
GROUP BY ROLLUP (month, method)
