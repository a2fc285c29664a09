"""Structured Streaming jobs: results kept current while source files arrive."""
