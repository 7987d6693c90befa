"""Shared streaming utilities: start positions, checkpointing and stream writers."""
