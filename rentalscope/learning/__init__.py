"""Multi-task networks: data-parallel training, scoring, evaluation and explanation."""
