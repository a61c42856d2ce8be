"""Column expressions: JSON kinds, telemetry parsing and repair, keys and calendars."""
