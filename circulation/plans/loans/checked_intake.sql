-- Each incoming loan once, with its converted dates and its reasons for rejection.
WITH intake AS (SELECT DISTINCT * FROM loan_intake),
texts AS (SELECT DISTINCT unnest([loan_date, loan_due_date, loan_return_date]) AS text FROM intake),
dates AS (
    SELECT text, try_strptime(replace(text, ' ', ''), ['%Y-%m-%d', '%Y'])::DATE AS day
    FROM texts
    WHERE regexp_full_match(replace(text, ' ', ''), '\d{4}(-\d\d?-\d\d?)?') AND year(day) >= 1
)
SELECT seq, batch_id, member_id, item_id,
       lent.day AS loan_date, due.day AS loan_due_date, back.day AS loan_return_date,
       nullif(concat_ws(',',
           CASE WHEN member_id IS NULL THEN 'member_missing' END,
           CASE WHEN item_id IS NULL THEN 'item_missing' END,
           CASE WHEN i.loan_date IS NULL THEN 'loan_date_missing' END,
           CASE WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'member_unknown' END,
           CASE WHEN item_id NOT IN (SELECT item_id FROM catalogue) THEN 'item_unknown' END,
           CASE WHEN i.loan_date IS NOT NULL AND lent.day IS NULL THEN 'bad_loan_date' END,
           CASE WHEN i.loan_due_date IS NOT NULL AND due.day IS NULL THEN 'bad_due_date' END,
           CASE WHEN i.loan_return_date IS NOT NULL AND back.day IS NULL THEN 'bad_return_date' END
       ), '') AS reasons
FROM intake i
LEFT JOIN dates lent ON lent.text = i.loan_date
LEFT JOIN dates due ON due.text = i.loan_due_date
LEFT JOIN dates back ON back.text = i.loan_return_date
