"""The jobs: one function `(spark, data_dir) -> DataFrame` per report or table, with SQL
statements of the same results beside the deterministic ones."""
