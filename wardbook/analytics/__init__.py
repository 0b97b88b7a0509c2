"""Reports on volume, resolution time and location, computed from stored requests."""
