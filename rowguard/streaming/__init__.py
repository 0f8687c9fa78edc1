"""Structured Streaming jobs. Each checkpoints its progress and can resume after a restart."""
