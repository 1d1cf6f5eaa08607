"""End-to-end jobs: each takes inputs and an output folder, then writes and returns its result."""
