"""End-to-end batch jobs. Each takes its input and output paths as arguments."""
