"""ledgerwatch: a Spark-native engine for finding unusual bank transactions.

The package cleans raw transaction feeds and uploaded statement files, derives
calendar, per-account and seven-day velocity features, scores every row with a
distributed Isolation Forest and a per-account z-score rule, and combines both
into High, Medium and Normal risk levels. Every report is an ordinary
DataFrame.

Layout:
    functions/  column expressions (parsing, calendar, string normalisation)
    sources/    readers and writers (feed tables, CSV text, CSV stages)
    operators/  DataFrame -> DataFrame steps (cleaning, features, forest, reports)
    plans/      composed pipelines and the named jobs built from them
    streaming/  Structured Streaming and incremental versions of the cleaning
"""

__version__ = "0.1.0"
