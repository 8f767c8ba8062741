"""End-to-end batch jobs that read input and write output."""
