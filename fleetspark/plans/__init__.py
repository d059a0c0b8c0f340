"""Query entry points: each takes (spark, data_dir), reads the fleet tables and
returns a DataFrame.  SQL constants beside them state the same result in
portable SQL and serve as independent checks."""
