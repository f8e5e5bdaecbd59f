SELECT 'title_search' AS routine_name, argument, item_title, year_of_publication AS result_date,
       NULL::BIGINT AS loan_id
FROM (VALUES ('The'), ('g_rden%of'), ('[a-c]'), ('\'), (NULL)) AS calls(argument)
JOIN catalogue ON lower(item_title) LIKE '%' || lower(argument) || '%'
UNION ALL
SELECT 'loans_due', '2023-04-19', item_title, loan_due_date, loan_id FROM {{loans_due}}
