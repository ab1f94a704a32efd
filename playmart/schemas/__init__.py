"""Schemas, keys and constraints for every feed and stored table."""
