"""Column expressions for epoch timestamps, the wire format and id lists."""
