"""Models that explain and predict which constructor wins a season."""
