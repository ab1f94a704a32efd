"""The end-to-end jobs that a scheduler runs."""
