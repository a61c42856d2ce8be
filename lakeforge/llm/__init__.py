"""Preparing text for training language models: filtering, de-duplication, packing and sharding."""
