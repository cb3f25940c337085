"""Reusable DataFrame operators: ranking, snapshots, keys, joins, sketches, versions, merges."""
