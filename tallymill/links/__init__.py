"""Non-iterative link graph analyses that use a fixed number of joins."""
