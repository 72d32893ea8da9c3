-- Every day of the default history.
SELECT day::DATE AS fecha FROM generate_series(DATE '2025-11-03', DATE '2026-02-28', INTERVAL 1 DAY) AS days(day)
