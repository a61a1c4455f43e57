WITH views AS (
    SELECT *, row_number() OVER () AS n FROM view_archive
), newest AS (
    SELECT v.n, max_by({'ts': u.user_ts, 'region': u.regionid, 'gender': u.gender},
                       {'ts': u.user_ts, 'o': u."offset", 'p': u.partition}) AS r
    FROM views v JOIN user_archive u ON u.userid = v.userid AND u.user_ts <= v.view_ts
    GROUP BY v.n
)
SELECT v.partition, v."offset", v.view_ts, v.userid, v.pageid, v.viewtime,
       r.ts AS user_ts, r.region AS regionid, r.gender AS gender
FROM views v LEFT JOIN newest USING (n)
