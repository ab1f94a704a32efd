"""Chart, audience, behavior and affinity analytics derived from the listening history."""
