"""Column expressions for text, numbers, dates and geographic coordinates. All of them run inside the JVM."""
