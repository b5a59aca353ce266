"""Jobs that pull data from the service and write the bronze, silver and gold layers."""
