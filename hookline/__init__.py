"""hookline: URL threat analytics on Spark.

The package tells phishing URLs from legitimate ones at scale. It samples benign
URLs from crawl tables, picks new entries out of threat feeds (in batch or as a
stream), labels URLs against blocklists, computes 27 lexical URL features as
native column expressions, profiles the resulting datasets, trains and tunes
classical and character-level classifiers, and compares detectors with one
family of metrics.

Label 0 is phishing and label 1 is legitimate, everywhere.

Layout:

- ``functions``: Column expressions (stripping, decoding, URL parts, features, times).
- ``sources``: typed table readers and file sinks.
- ``operators``: DataFrame-to-DataFrame operators grouped by subject.
- ``plans``: jobs that read a folder of tables and compose operators.
- ``streaming``: Structured Streaming jobs for feeds and lookups.
"""

PHISHING = 0
LEGITIMATE = 1

__all__ = ["PHISHING", "LEGITIMATE"]
