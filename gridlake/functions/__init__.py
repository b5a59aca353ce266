"""Column expressions. All except the hexagonal index use Spark built-in functions and run in the JVM."""
