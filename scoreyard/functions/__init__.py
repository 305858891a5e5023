"""Column functions composed entirely of Spark built-ins, so they run in the JVM."""
