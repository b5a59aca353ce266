"""Type casting and deduplication of raw readings, weather, installations and boundaries."""
