"""The ten normalized tables and their load strategies."""
