"""Railway punctuality on Spark: builds validated tables and reports from a JSON timetable feed."""
