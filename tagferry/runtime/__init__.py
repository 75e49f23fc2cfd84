"""Session setup, shared scratch storage, caching and concurrent actions."""
