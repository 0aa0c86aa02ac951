"""I/O for input tables, folders of whole files and stored tables."""
