"""General-purpose DataFrame primitives that tolerate data skew."""
