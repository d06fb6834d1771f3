"""Convert master tables to compact numeric model inputs, consistently for training and scoring."""
