"""Data sources and storage: the timetable service, input tables, lake and warehouse."""
