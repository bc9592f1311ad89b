"""Column expressions. All use Spark SQL built-ins, so they run inside generated code."""
