"""Load monitoring: run logs and alerts on staged data."""
