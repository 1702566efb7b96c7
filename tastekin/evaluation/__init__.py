"""Predictor evaluation: error metrics, validation schemes, timing and report metrics."""
