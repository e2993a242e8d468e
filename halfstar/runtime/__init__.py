"""Session setup, shared scratch storage and concurrent job submission."""
