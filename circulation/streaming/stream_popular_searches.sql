WITH placed AS (
    SELECT seq, lower(trim(search_term, ' ')) AS term,
           searched_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start
    FROM title_searches
),
counted AS (
    SELECT week_start, term, count(DISTINCT seq) AS searches
    FROM placed
    WHERE term <> ''
    GROUP BY ALL
)
SELECT week_start, rank() OVER (PARTITION BY week_start ORDER BY searches DESC, term)::INT AS place,
       term, searches
FROM counted
QUALIFY place <= 10
