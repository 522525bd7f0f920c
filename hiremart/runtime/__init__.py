"""Session settings, shared scratch space and file system access."""
