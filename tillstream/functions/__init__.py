"""Column expressions. All use Spark built-in functions and support streaming DataFrames."""
