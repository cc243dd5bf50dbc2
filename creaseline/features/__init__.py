"""Point-in-time features, using only data available at the start of the match date."""
