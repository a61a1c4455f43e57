-- Left interval join of page views to user records within +-20 s.
WITH joined AS (
  SELECT v.view_ts, v.userid AS pageviews_userid, v.pageid, v.viewtime,
         u.user_ts, u.userid AS users_userid, u.gender
  FROM view_archive v
  LEFT JOIN user_archive u
    ON v.userid = u.userid
   AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
)
SELECT * FROM joined
