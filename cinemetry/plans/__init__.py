"""Jobs: each takes (spark, tables_dir) and returns a DataFrame. The ``.sql``
files beside them state, in DuckDB SQL over the input tables, what several
jobs return; the tests compare the two."""
