"""Composed jobs: posts, keywords, sentiment, reports, harvest and analytics."""
