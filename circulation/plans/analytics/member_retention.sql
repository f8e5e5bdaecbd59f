WITH cohorts AS (
    SELECT member_id, date_trunc('month', date_joined)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, loan_date)::INT AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members, active_members / cohort_size AS retention
FROM cohorts JOIN loans USING (member_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
