"""Column expressions used by the census reports (all JVM-side built-ins)."""
