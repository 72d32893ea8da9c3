"""Data sources and sinks: raw inputs, date-partitioned tables and temporary storage."""
