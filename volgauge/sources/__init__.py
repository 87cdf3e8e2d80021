"""I/O for bar files, vendor responses, stored tables and scratch space."""
