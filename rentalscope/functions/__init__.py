"""Column expressions: pure, native and usable in batch and streaming plans alike."""
