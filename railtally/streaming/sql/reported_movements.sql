SELECT DISTINCT * FROM stop_reports
WHERE (trainNumber || departureDate || operatorUICCode) IS NOT NULL AND actualTime IS NOT NULL
