"""Correlation analysis: report jobs, lead-lag analysis, pair trading and networks."""
