SELECT loan_date, count(seq) AS new_loans, count(*) AS no_of_loans
FROM (FROM loans UNION ALL BY NAME FROM {{checked_intake}} WHERE reasons IS NULL)
GROUP BY loan_date
