"""End-to-end jobs that read inputs, run operators and publish results."""
