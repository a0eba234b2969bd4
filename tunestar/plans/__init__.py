"""Table builders, loads and queries, one module per star profile plus shared reports.

Builders are pure ``DataFrame -> DataFrame`` functions.  Each module also has job functions
taking ``(spark, root)``, where ``root`` is the folder holding the input tables, which
read the inputs and run one builder, load or query.
"""
