-- Every landed line with its 1-second batch end in epoch ms.
SELECT seq, value, ingest_ts,
       CAST((floor(epoch_us(ingest_ts) / 1000000) + 1) * 1000 AS BIGINT) AS batch_ms
FROM feed_lines
