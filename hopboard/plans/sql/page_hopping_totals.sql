-- Views, view time and distinct viewers per page and hopping window, without the join.
WITH windowed AS (
  SELECT v.*, (epoch_us(v.view_ts) // 10000000 - h.k) * 10 AS start_s
  FROM view_archive v CROSS JOIN range(6) AS h(k)
)
SELECT pageid, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 60) AS window_end,
       count(*) AS views, CAST(sum(viewtime) AS BIGINT) AS viewtime_sum,
       CAST(count(DISTINCT userid) AS BIGINT) AS users_count
FROM windowed GROUP BY pageid, start_s
