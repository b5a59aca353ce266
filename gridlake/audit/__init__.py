"""Reports on the health of landed files, raw tables and past runs."""
