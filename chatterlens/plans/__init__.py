"""Named queries over a folder of tables: each takes ``(spark, folder)`` and
returns a DataFrame. They load the tables, fix the report parameters and
compose the operators."""
