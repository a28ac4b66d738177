-- Raw lines per 1-second ingest batch; batch_ms is the end of the bucket in epoch ms.
SELECT CAST((floor(epoch_us(ingest_ts) / 1000000) + 1) * 1000 AS BIGINT) AS batch_ms, COUNT(*) AS n
FROM feed_lines
GROUP BY ALL
