"""Column expressions shared by the jobs: URL parts, bag lookups, exact
rounded rates, local dates and text normalisation. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
