-- Backfill chunks with how far they have landed.
SELECT *, ['missing', 'half', 'done'][
    1 + (power_path IN (SELECT file_path FROM landed_lines))::INT
      + (demand_path IN (SELECT file_path FROM landed_lines))::INT] AS state
FROM backfill_chunks
