"""Train, evaluate, explain, tune and save the gradient-boosted credit default model."""
