"""moodgrid: social-post sentiment by place, time and weather, as Spark jobs.

Subpackages:

* ``functions`` - column expressions (text cleaning, keyword and emoticon
  matching, locations, map cells, six-hour cycles) and the fixed vocabularies;
* ``sources`` - readers for landed tables and line archives, and sinks;
* ``operators`` - reusable DataFrame operators and ML stages (deduplication,
  country lookup, weather join, raster fold, splits, metrics, models);
* ``plans`` - the batch jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` - Structured Streaming collectors and stateful jobs.
"""

__version__ = "0.1.0"
