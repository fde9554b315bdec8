SELECT DISTINCT *, received_at::DATE AS received_date FROM stop_reports
