"""spotgrid: day-ahead electricity prices on Spark.

The package turns landed market documents (XML price curves of many bidding zones) into a
regular quarter-hour price table and answers consumer questions over it: prices with VAT,
local daily and monthly means, time ranges, cheapest intervals, completeness and audits.

Layout:

- ``functions``: column expressions (market-day windows, time-zone buckets, money).
- ``sources``: declared table schemas, the XML document decoder, the document fetcher.
- ``operators``: DataFrame-to-DataFrame building blocks (fill, deduplication, merges, checks).
- ``plans``: the named jobs, each a function of ``(spark, base_dir, ...)``.
- ``streaming``: the incremental forms of the loads and reports.
"""

__version__ = "0.1.0"
