"""Output sinks: table layouts, append-only and keyed tables, and the billing store."""
