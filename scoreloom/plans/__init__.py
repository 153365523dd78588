"""Batch jobs that combine sources, operators and sinks. All jobs are safe to rerun."""
