"""Models trained on trip data: trip duration, demand, station usage patterns and rider types."""
