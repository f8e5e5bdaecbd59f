WITH patterns AS (SELECT DISTINCT '%' || lower(search_term) || '%' AS pattern FROM title_searches),
titles AS MATERIALIZED (SELECT lower(item_title) AS title, * FROM catalogue),
answers AS (
    SELECT pattern, count(*) AS hits,
           first(item_id ORDER BY year_of_publication DESC, item_id) AS newest_item_id
    FROM patterns JOIN titles ON title LIKE pattern
    GROUP BY pattern
)
SELECT DISTINCT seq, coalesce(hits, 0) AS hits, newest_item_id
FROM title_searches LEFT JOIN answers ON pattern = '%' || lower(search_term) || '%'
