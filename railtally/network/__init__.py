"""Network analysis of the timetable: station links, passenger journeys and delay propagation."""
