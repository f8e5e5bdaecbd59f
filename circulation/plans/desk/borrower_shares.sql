SELECT member_id, count(*) AS loan_count, count(*) / sum(count(*)) OVER () AS share
FROM loans
GROUP BY member_id
