SELECT count(*) FILTER (loan_date = DATE '2023-02-24') AS no_of_loans FROM loans
