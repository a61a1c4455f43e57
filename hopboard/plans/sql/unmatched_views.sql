-- Page views with no user record of the same id within +-20 s.
SELECT v.partition, v.offset, v.view_ts, v.userid, v.pageid, v.viewtime
FROM view_archive v
WHERE NOT EXISTS (
  SELECT 1 FROM user_archive u
  WHERE u.userid = v.userid
    AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
)
