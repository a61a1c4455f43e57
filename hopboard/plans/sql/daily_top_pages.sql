-- Left interval join of page views to user records within +-20 s.
WITH joined AS (
  SELECT v.view_ts, v.userid AS pageviews_userid, v.pageid, v.viewtime,
         u.user_ts, u.userid AS users_userid, u.gender
  FROM view_archive v
  LEFT JOIN user_archive u
    ON v.userid = u.userid
   AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
),
daily AS (
  SELECT CAST(to_timestamp(epoch_us(view_ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         gender, pageid, CAST(sum(viewtime) AS BIGINT) AS viewtime_sum,
         CAST(count(DISTINCT pageviews_userid) AS BIGINT) AS users_count
  FROM joined GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY day, gender ORDER BY viewtime_sum DESC NULLS LAST)
                 AS INTEGER) AS g_rank
  FROM daily
) WHERE g_rank <= 10
