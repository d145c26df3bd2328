"""Fare, duration, passenger and demand models. Each is trained on aggregates computed in one pass over the trips."""
