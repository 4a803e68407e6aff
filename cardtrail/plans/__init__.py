"""Multi-step plans: the greedy route walk, k-modes fitting, end-to-end runs."""
