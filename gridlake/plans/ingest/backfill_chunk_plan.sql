SELECT request_id, chunk_no, date_start AS chunk_start, date_end AS chunk_end, power_path, demand_path, state
FROM chunk_states
