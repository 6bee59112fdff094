"""Reading and writing tables: Parquet inputs, headed CSV hand-off and text feature lists."""
