"""Analyses that combine spot prices, futures, renewables and gas storage."""
