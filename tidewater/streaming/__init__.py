"""Structured Streaming jobs: transaction monitor, message annotation and
landing a topic in files. Each takes a topic, an output folder and a
checkpoint folder; the checkpoint makes a restart continue exactly where the
previous run stopped."""
