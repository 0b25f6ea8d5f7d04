"""meteoloom: weather-station ingest and sensor-service sync as Spark jobs.

The package reads logger files, portal pages, XML bulletins and energy
workbooks from many stations at once, turns them into one deduplicated UTC
observation table, maps provider property names to a shared vocabulary, and
plans (and optionally sends) the changes that keep an OGC SensorThings
service in sync.

Layout:

* ``sources``   - readers that turn stored tables and fetched bodies into rows
* ``functions`` - column expressions shared by many jobs (time, text, results)
* ``operators`` - DataFrame-in, DataFrame-out transformations
* ``sinks``     - the partitioned observation store, file cursors and service delivery
* ``plans``     - whole jobs composed from the operators
* ``streaming`` - Structured Streaming ingest, publish and growing-file tailing
* ``transport`` - HTTP and file clients used on the executors
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
