-- Hourly join quality: views, matched, several matches, conflicting genders, joined rows.
WITH views AS (
  SELECT row_number() OVER () AS vid, * FROM view_archive
), per_view AS (
  SELECT v.vid, any_value(v.view_ts) AS view_ts, count(u.user_ts) AS records,
         count(DISTINCT CASE WHEN u.user_ts IS NOT NULL THEN coalesce('v:' || u.gender, 'null') END) AS genders
  FROM views v
  LEFT JOIN user_archive u
    ON v.userid = u.userid
   AND u.user_ts BETWEEN v.view_ts - INTERVAL 20 SECOND AND v.view_ts + INTERVAL 20 SECOND
  GROUP BY v.vid
)
SELECT to_timestamp(epoch_us(view_ts) // 3600000000 * 3600) AS hour,
       count(*) AS views,
       count(*) FILTER (WHERE records >= 1) AS matched,
       count(*) FILTER (WHERE records >= 2) AS multi,
       count(*) FILTER (WHERE genders >= 2) AS conflicting,
       CAST(sum(greatest(records, 1)) AS BIGINT) AS joined_rows
FROM per_view GROUP BY 1
