"""Spark jobs that turn a paginated news search feed into checked, analysis-ready tables."""
