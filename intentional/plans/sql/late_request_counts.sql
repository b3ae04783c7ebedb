-- Per send day: distinct requests, those over an hour late, the longest delay in whole seconds.
WITH d AS (SELECT DISTINCT request_id, received_at, ingested_at FROM requests)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE ingested_at > received_at + INTERVAL 1 HOUR) AS n_late,
       CAST(max(floor(epoch_us(ingested_at - received_at) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
