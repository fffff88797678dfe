"""Data sources and sinks: landed feeds, topics, tables and the warehouse."""
