"""recordlink: link relational contact tables with a document collection on Spark.

The library reads relational tables and an exported document collection as
DataFrames, flattens the JSON location arrays stored as text in the documents,
matches records on exact or case-insensitive user names, applies keyed
location updates and publishes results through a durable staging copy.

Everything is expressed with built-in Spark SQL functions so the same plans run
on a laptop or on a large cluster:

* ``recordlink.sources``   - table and collection readers, sinks, staging and publish
* ``recordlink.functions`` - column expressions: location parsing, name keys
* ``recordlink.operators`` - reusable DataFrame operators: joins, updates,
  profiles, de-duplication, connected components
* ``recordlink.plans``     - the jobs themselves, one function per job
* ``recordlink.streaming`` - Structured Streaming jobs over the change feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
