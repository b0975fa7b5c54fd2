"""Regression forests: training, persistence, validation, serving and scoring."""
