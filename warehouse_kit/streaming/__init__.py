"""Structured Streaming jobs over landed files.

Each job checkpoints its progress in a folder, writes its result after every
micro-batch, and can be stopped and restarted without losing or repeating
input. ``available_now`` runs process what has landed and then stop.
"""
