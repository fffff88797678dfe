"""Column expressions for timestamps, numbers, JSON payloads and HTML."""
