"""Dimension, bridge and fact tables of the warehouse."""
