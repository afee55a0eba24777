"""Revenue models of a marketplace line's amount: features, split, fit, score, metrics."""
