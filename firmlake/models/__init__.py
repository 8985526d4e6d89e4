"""Spark ML models for estimation, risk scoring and clustering."""
