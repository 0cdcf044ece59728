"""Column expressions shared by the jobs: number and date parsing, text
cleanup, calendar fields and display labels.  All are native Spark
expressions, so they stay inside whole-stage code generation."""
