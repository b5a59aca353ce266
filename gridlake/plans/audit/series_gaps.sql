SELECT * FROM power_gaps
