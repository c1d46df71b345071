"""campaignflow: Spark DataFrame jobs for preparing telecom marketing-campaign data.

The package is organised by role:

* ``sources``   -- reading warehouse tables with schema checks, snapshot families, ingest.
* ``functions`` -- Column expressions (dates, text patterns, tiers, sampling hashes).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, merges, ranking, sampling).
* ``sinks``     -- table writes, the consent feed file, audit log and published run state.
* ``plans``     -- the batch jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the ingest-side jobs.

Every job is expressed with built-in Spark SQL expressions so that Catalyst can push
filters into the Parquet scans, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
