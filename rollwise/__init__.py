"""rollwise: reporting, cleaning and player-cohort jobs expressed as Spark DataFrame plans.

Four families of work live here:

* epidemic time series (rates, peaks, daily totals, running vaccination totals),
* property-sale cleaning (date standardization, address filling and splitting,
  recoding, deduplication, incremental upserts),
* new-player retention (first plays and day-N returns, kept fresh by refresh or stream),
* monthly player lifecycle classification (daily rollups with lifecycle labels).

``rollwise.operators`` holds DataFrame -> DataFrame transforms, ``rollwise.plans``
holds jobs that read the input tables from a folder and run those transforms,
``rollwise.streaming`` keeps stored results fresh, ``rollwise.sources`` reads and
stages tables and ``rollwise.functions`` holds column expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
