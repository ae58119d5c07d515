"""mpilake: a Spark library that turns scattered patient registers into a governed master patient index.

Sub-packages:

* ``functions`` -- native column expressions that clean identity fields (names, ids, phones, dates, sex codes)
  and a vectorised longest-common-subsequence similarity.
* ``operators`` -- DataFrame-to-DataFrame operators: canonical records, identity resolution, lake
  harmonisation, consent governance, reports, linkage evaluation and keyed table writes.
* ``sources`` -- readers and ingestion bookkeeping (file scans, fingerprints, the batch ledger, raw landing).
* ``plans`` -- whole jobs (extract, conform, publish, master-index load, evaluation) built from the operators.
* ``streaming`` -- Structured Streaming versions of the consent, audit and matching jobs.
"""

__version__ = "0.1.0"
