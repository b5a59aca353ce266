"""Data sources and sinks: input tables, the market API, landed files and the catalog."""
