-- The rows of both check reports.
SELECT * FROM quality_report_silver UNION ALL SELECT * FROM quality_report_gold
