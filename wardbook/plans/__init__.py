"""Multi-step jobs that modify a warehouse."""
