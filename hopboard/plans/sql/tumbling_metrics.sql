-- Left interval join of page views to user records within +-20 s.
WITH joined AS (
  SELECT v.view_ts, v.userid AS pageviews_userid, v.pageid, v.viewtime,
         u.user_ts, u.userid AS users_userid, u.gender
  FROM view_archive v
  LEFT JOIN user_archive u
    ON v.userid = u.userid
   AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
),
-- One whole-minute window per joined row.
minutes AS (
  SELECT gender, pageid, to_timestamp(epoch_us(view_ts) // 60000000 * 60) AS window_start,
         to_timestamp(epoch_us(view_ts) // 60000000 * 60 + 60) AS window_end,
         viewtime, pageviews_userid
  FROM joined
)
SELECT gender, pageid, window_start, window_end,
       CAST(sum(viewtime) AS BIGINT) AS viewtime_sum,
       CAST(count(DISTINCT pageviews_userid) AS BIGINT) AS users_count
FROM minutes GROUP BY gender, pageid, window_start, window_end
