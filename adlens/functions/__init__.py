"""Column expressions shared by the operators.  All are JVM-side Spark
expressions, so they stay inside whole-stage code generation."""
