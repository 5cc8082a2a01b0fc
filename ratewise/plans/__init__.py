"""Composite jobs: product and review preparation, the training table, the experiment, image sync."""
