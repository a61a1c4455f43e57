-- Each page view in the six 60 s windows (starts every 10 s) containing its view time.
SELECT v.partition, v.offset, v.view_ts,
       to_timestamp((epoch_us(v.view_ts) // 10000000 - h.k) * 10) AS window_start,
       to_timestamp((epoch_us(v.view_ts) // 10000000 - h.k) * 10 + 60) AS window_end
FROM view_archive v CROSS JOIN range(6) AS h(k)
