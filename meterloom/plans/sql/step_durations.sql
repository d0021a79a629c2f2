SELECT *, ended_ms - started_ms AS duration_ms FROM step_pairs
