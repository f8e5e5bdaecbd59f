WITH asked AS (
    SELECT DISTINCT seq, member_id, searched_at::DATE AS day, lower(trim(search_term, ' ')) AS term
    FROM title_searches
    WHERE member_id IS NOT NULL AND term <> ''
),
answers AS (
    SELECT DISTINCT ON (seq) seq, loan_id, (loan_date - day)::INT AS days_to_loan
    FROM asked JOIN loans USING (member_id) JOIN catalogue USING (item_id)
    WHERE loan_date BETWEEN day AND day + 7 AND contains(lower(item_title), term)
    ORDER BY loan_date, loan_id
)
SELECT seq, member_id, loan_id, days_to_loan FROM asked LEFT JOIN answers USING (seq)
