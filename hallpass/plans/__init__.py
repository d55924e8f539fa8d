"""Table jobs: each reads a folder of domain tables, runs operators and returns (and,
where the job maintains a table, writes) the result. Every job takes
``(spark, base, **parameters)`` where ``base`` is the folder holding the tables.
"""
