"""End-to-end jobs that read input tables and files and write their outputs."""
