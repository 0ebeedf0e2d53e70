"""Column expressions that tolerate malformed values and are independent of the session time zone."""
