"""Jobs over stored tables: each reads its inputs from a folder of Parquet
tables, writes its outputs to a warehouse folder and returns what it wrote."""
