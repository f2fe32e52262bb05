"""Test helpers: edge-case data, single-machine reference implementations and result comparison."""
