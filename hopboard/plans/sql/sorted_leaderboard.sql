-- Left interval join of page views to user records within +-20 s.
WITH joined AS (
  SELECT v.view_ts, v.userid AS pageviews_userid, v.pageid, v.viewtime,
         u.user_ts, u.userid AS users_userid, u.gender
  FROM view_archive v
  LEFT JOIN user_archive u
    ON v.userid = u.userid
   AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
),
-- Each joined row in the six 60 s windows (starts every 10 s) containing its view time.
windowed AS (
  SELECT j.*, (epoch_us(j.view_ts) // 10000000 - h.k) * 10 AS start_s
  FROM joined j CROSS JOIN range(6) AS h(k)
),
metrics AS (
  SELECT gender, pageid, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 60) AS window_end,
         CAST(sum(viewtime) AS BIGINT) AS viewtime_sum,
         CAST(count(DISTINCT pageviews_userid) AS BIGINT) AS users_count
  FROM windowed
  GROUP BY gender, pageid, start_s
),
latest AS (
  SELECT * FROM metrics
  QUALIFY rank() OVER (PARTITION BY gender, pageid ORDER BY window_end DESC) = 1
),
board AS (
  SELECT gender, pageid, viewtime_sum, users_count FROM latest
  QUALIFY dense_rank() OVER (PARTITION BY gender ORDER BY viewtime_sum DESC NULLS LAST) <= 10
)
SELECT CAST(row_number() OVER (ORDER BY gender ASC NULLS FIRST, viewtime_sum DESC NULLS LAST,
                                        pageid ASC NULLS LAST) AS INTEGER) AS position,
       gender, pageid, viewtime_sum, users_count
FROM board
