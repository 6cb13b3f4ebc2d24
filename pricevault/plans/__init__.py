"""End-to-end jobs and runnable queries over a folder of stored tables."""
