"""Delay models: encoders, training, evaluation metrics and explanations."""
