"""Futures settlements: power, gas and heat rates."""
