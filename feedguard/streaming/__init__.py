"""Structured Streaming: the gate and its reports kept current as deliveries land."""
