"""Analyses of journeys, locations and the network."""
