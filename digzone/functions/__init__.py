"""Column expressions for shapes, segments, codes and timestamps. All of them run in the JVM."""
