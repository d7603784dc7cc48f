"""Table schemas and storage I/O."""
