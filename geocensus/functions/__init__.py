"""Column expressions for names, counts, coordinates and polygons. All run in the JVM."""
