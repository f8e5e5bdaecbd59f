WITH searches AS (
    SELECT *, searched_at > lag(searched_at) OVER in_order + INTERVAL 30 MINUTE AS after_break
    FROM (SELECT DISTINCT * FROM title_searches WHERE member_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY member_id ORDER BY searched_at, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER in_order AS session_no
    FROM searches
    WINDOW in_order AS (PARTITION BY member_id ORDER BY searched_at, seq)
)
SELECT member_id, min(searched_at) AS session_start, max(searched_at) AS session_end,
       count(*) AS searches, last(search_term ORDER BY searched_at, seq) AS last_term
FROM numbered
GROUP BY member_id, session_no
