WITH runs AS (
    SELECT *, status = 'success' AS succeeded,
        row_number() OVER (
            PARTITION BY notebook_name ORDER BY start_time, end_time, status, rows_in, rows_out) AS run_no
    FROM (SELECT DISTINCT * FROM run_log)
)
SELECT notebook_name, count(*) AS runs, count(*) FILTER (NOT succeeded) AS failures,
    max(run_no - last_success_no) AS longest_failure_streak,
    count(*) FILTER (succeeded AND rows_out = 0) AS empty_successes,
    count(*) FILTER (succeeded AND rows_out < rows_in) AS lossy_successes,
    avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds,
    arg_max(status, run_no) AS last_status, max(end_time) FILTER (succeeded) AS last_success_time
FROM (
    SELECT *, max(if(succeeded, run_no, 0)) OVER (PARTITION BY notebook_name ORDER BY run_no) AS last_success_no
    FROM runs
)
GROUP BY ALL
