"""Storage utilities: file system locations, the shared scratch directory and versioned outputs."""
