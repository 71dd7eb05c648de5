"""DataFrame-to-DataFrame operators that do not read from or write to user-supplied paths."""
