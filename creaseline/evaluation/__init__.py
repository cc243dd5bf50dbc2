"""Metrics and calibration of predicted probabilities."""
