"""Column expressions for text, hashtags, timestamps and output formatting; all run inside the JVM."""
