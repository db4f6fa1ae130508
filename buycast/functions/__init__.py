"""Column expressions: cheap, composable and evaluated inside the JVM."""
