"""Preparing training text at corpus scale: filtering, deduplication, counting, sharding and packing."""
