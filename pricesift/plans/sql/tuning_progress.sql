WITH bars AS (
    SELECT log_id, line_no, generate_subscripts(found, 1) AS match_no,
           regexp_extract(unnest(found), 'Tuning (\w+):\s+(\d+)%\|.*?\|\s*(\d+)/(\d+)\s*\[(.+?)<(.+?),\s*(.*?)\]',
                          ['model', 'percent', 'step', 'steps', 'elapsed', 'remaining', 'speed']) AS bar
    FROM (
        SELECT DISTINCT log_id, line_no,
               regexp_extract_all(line, 'Tuning \w+:\s+\d+%\|.*?\|\s*\d+/\d+\s*\[.+?<.+?,\s*.*?\]') AS found
        FROM tuning_log_lines
    )
)
SELECT log_id, line_no, match_no::INT AS match_no, bar.model AS model_name,
       try_cast(bar.percent AS INT) AS percent_done,
       try_cast(bar.step AS INT) AS current_step,
       try_cast(bar.steps AS INT) AS total_steps,
       CASE WHEN regexp_full_match(bar.elapsed, '\d+:\d+:\d+')
            THEN clock[1]::DOUBLE * 60 + clock[2]::DOUBLE + clock[3]::DOUBLE / 60 ELSE 0 END AS elapsed_minutes,
       bar.remaining AS remaining, bar.speed AS speed
FROM (SELECT *, string_split(bar.elapsed, ':') AS clock FROM bars)
