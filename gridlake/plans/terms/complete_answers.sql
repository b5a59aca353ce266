-- The answers of ranges for which both datasets were answered.
SELECT *, if(dataset = 'power', 'power_region_fueltech', 'demand_region') AS prefix
FROM answers
QUALIFY count(*) OVER (PARTITION BY network_code, date_start, date_end) = 2
