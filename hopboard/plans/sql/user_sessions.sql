WITH views AS (
    SELECT DISTINCT ON (partition, "offset") * FROM view_archive WHERE userid IS NOT NULL
), marked AS (
    SELECT *, coalesce(view_ts - lag(view_ts) OVER one > INTERVAL 30 MINUTE, true) AS begins
    FROM views WINDOW one AS (PARTITION BY userid ORDER BY view_ts)
), numbered AS (
    SELECT *, sum(begins::int) OVER (PARTITION BY userid ORDER BY view_ts) AS session FROM marked
)
SELECT userid, min(view_ts) AS session_start, max(view_ts) AS session_end, count(*) AS views,
       count(DISTINCT pageid) AS pages, sum(viewtime)::bigint AS viewtime_sum
FROM numbered GROUP BY userid, session
