"""Training, comparison, persistence and explainability for negative-review risk models."""
