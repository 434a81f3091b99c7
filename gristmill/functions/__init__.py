"""Column functions: each takes and returns ``pyspark.sql.Column`` expressions,
so they stay inside whole-stage code generation."""
