"""Feature selection: drop uninformative, redundant and protected features."""
