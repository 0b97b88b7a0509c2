"""Data-quality reports on the feed, the stored table and past runs."""
