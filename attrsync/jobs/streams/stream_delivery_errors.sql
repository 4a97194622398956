SELECT to_timestamp(3600 * first_hour) AS window_start, to_timestamp(3600 * (first_hour + 3)) AS window_end,
       count(*) FILTER (status_code = 200) AS successes, count(*) FILTER (status_code = 202) AS accepted,
       count(*) - successes - accepted AS errors, errors / count(*) AS error_rate
FROM (
    SELECT DISTINCT request_id, sent_at, status_code, epoch_us(sent_at) // 3600000000 - back AS first_hour
    FROM receipts, range(3) t(back)
)
GROUP BY first_hour
