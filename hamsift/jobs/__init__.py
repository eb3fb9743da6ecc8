"""End-to-end batch jobs that take their inputs and output paths as arguments."""
