"""Training, comparison, persistence and inference for the win-probability models."""
