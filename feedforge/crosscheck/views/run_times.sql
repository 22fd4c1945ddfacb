FROM (VALUES (TIMESTAMP '2025-04-01'), (TIMESTAMP '2025-07-01')) t(run_time)
