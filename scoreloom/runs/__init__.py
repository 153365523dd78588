"""Runs: requested roll numbers, pending keys and log analysis."""
