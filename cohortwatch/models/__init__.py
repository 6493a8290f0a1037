"""Dropout risk models: training, tuning, comparison, inspection and persistence."""
