WITH dealt AS (
    SELECT row_id, match_with_user,
           row_number() OVER (PARTITION BY match_with_user ORDER BY row_id) AS place,
           (row_number() OVER (ORDER BY match_with_user, row_id) - 1) % 3 AS turn
    FROM training_rows
)
SELECT row_id, match_with_user,
       CASE WHEN place <= count(*) FILTER (turn = 0) OVER same_label THEN 0
            WHEN place <= count(*) FILTER (turn <= 1) OVER same_label THEN 1
            ELSE 2 END AS fold
FROM dealt
WINDOW same_label AS (PARTITION BY match_with_user)
