"""Captured result pages: HTML parsing, attempt classification and portal audits."""
