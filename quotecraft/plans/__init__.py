"""The jobs. Each takes a Spark session and the folder holding the tables and
returns its result as a DataFrame; ``*_SQL`` constants state the same results in
SQL over views named like the tables."""
