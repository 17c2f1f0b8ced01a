"""Models trained on the link graph. Each uses only the training rows passed to it."""
