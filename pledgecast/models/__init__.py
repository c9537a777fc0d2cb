"""The success classifier: its definition, training, tuning, scoring and storage."""
