"""Column helpers: built-in Spark expressions only, so they run inside the JVM and
serve batch and streaming plans alike."""
