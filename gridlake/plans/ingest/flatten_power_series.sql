SELECT * FROM power_records
