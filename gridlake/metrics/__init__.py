"""Market metrics over cleaned tables: demand, generation, weather and installed capacity."""
