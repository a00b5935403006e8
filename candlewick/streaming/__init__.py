"""Structured Streaming jobs: upserting loaders, tick bars and the incremental screen."""
