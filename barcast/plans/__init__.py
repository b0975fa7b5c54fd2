"""Batch jobs that compose sources and operators and publish the results."""
