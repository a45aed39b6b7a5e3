"""I/O for dump files, CSV exchange files, snapshots, the warehouse and scratch storage."""
