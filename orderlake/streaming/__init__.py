"""Checkpointed streaming jobs that move orders between files, topics and tables."""
