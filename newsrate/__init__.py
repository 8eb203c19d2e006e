"""Spark jobs that turn financial news into company impact tables and curated datasets.

Subpackages:

* ``sources``   - readers for the crawl log, feeds, API payloads, stored tables and JDBC.
* ``functions`` - Column-level helpers: HTML text, ISO 8601 times, strict JSON, text cleaning.
* ``operators`` - DataFrame-to-DataFrame steps: discovery, scraping, analysis, storage, curation.
* ``plans``     - whole jobs composed from the operators, each taking a table folder.
* ``streaming`` - incremental jobs built on Structured Streaming.
"""
