SELECT * FROM demand_records
