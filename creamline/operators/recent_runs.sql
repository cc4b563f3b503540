SELECT run_id, run_at, trigger, stage, status, duration_sec, message
FROM run_log ORDER BY run_at DESC, run_id DESC LIMIT 5
