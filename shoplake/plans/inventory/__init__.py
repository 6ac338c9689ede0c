"""Stock levels over time, reconstructed from inventory deltas."""
