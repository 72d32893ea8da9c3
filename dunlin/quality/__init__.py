"""Data quality: per-stage checks, the overall quality gate and reporting on rejected raw rows."""
