SELECT * FROM reporting_lag
