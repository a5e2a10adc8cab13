"""Structured Streaming: runners, result and state tables versioned by
micro-batch, and the streaming forms of the jobs."""
