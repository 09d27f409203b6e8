"""parcela: profile, clean and summarise scraped property listings on Apache Spark.

The package is organised as:

* ``parcela.rules``      - the constants every cleaning rule is parameterised by;
* ``parcela.functions``  - Column expressions (number parsing, district keys, ...);
* ``parcela.sources``    - readers with schema checks and committed table writes;
* ``parcela.operators``  - DataFrame -> DataFrame building blocks;
* ``parcela.plans``      - whole jobs, one function per report, taking a data folder;
* ``parcela.streaming``  - Structured Streaming variants of ingest, dedupe and reports.
"""

from parcela.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
