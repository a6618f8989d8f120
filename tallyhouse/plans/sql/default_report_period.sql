-- Thirty days before the run's interval start through its interval end, as UTC dates.
SELECT DISTINCT run_id,
       CAST(timezone('UTC', interval_start) AS DATE) - 30 AS period_start,
       CAST(timezone('UTC', interval_end) AS DATE) AS period_end
FROM report_runs
