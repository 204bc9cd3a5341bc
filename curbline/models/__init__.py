"""Models trained on trip data: demand, durations, outliers and clusters."""
