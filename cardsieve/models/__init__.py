"""Features, training, storage and scoring of fraud models."""
