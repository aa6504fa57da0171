"""Training, persistence, scoring and explainability for the delinquency models."""
