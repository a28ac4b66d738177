-- Logged batches holding records; a batch logged twice counts by its greatest log_id.
SELECT stream_id, batch_ms, arg_max(records, log_id) AS records
FROM ingest_batches
GROUP BY stream_id, batch_ms
HAVING arg_max(records, log_id) > 0
