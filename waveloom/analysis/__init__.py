"""Weighted results, weighting diagnostics and models over valid respondents."""
