"""Business reports on the normalized and warehouse models, and reconciliation between them."""
