"""DataFrame-in, DataFrame-out building blocks: current rows, metrics, ordinals, learners, scorers."""
