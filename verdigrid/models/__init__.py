"""Statistical and machine learning models for imagery."""
