"""Models for customer segmentation, scoring and targeting rules.

Supervised models exclude a fixed 25% holdout of customers, flagged ``held_out``, from training, so they can be
evaluated directly from their output. Features use only data available at prediction time.
"""
