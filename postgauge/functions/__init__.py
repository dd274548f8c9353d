"""Column expressions: text clean-up, tokenizing, masking and probabilities."""
