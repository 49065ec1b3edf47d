"""Analytics for train journeys, locations and the rail network."""
