"""Column functions: strict JSON handling and control-plane request building."""
