"""weblytics: web-log reports, word counts and movie recommendations on Spark.

Every job is a lazy DataFrame plan built from Spark's built-in expressions:

* ``sources``   read raw inputs (parquet tables, text folders, rating exports,
                saved stage files) into typed DataFrames.
* ``functions`` column expressions shared by the operators (tokenizers, strict
                number checks, log-field rules).
* ``operators`` table-to-table transformations (log parsing and reports, word
                counts, item-based and user-based collaborative filtering).
* ``sinks``     writers for key<TAB>value text and JDBC tables.
* ``plans``     ready-made reports over a folder of parquet tables, and the
                end-to-end file jobs.
* ``streaming`` incremental versions of the reports on Structured Streaming.
"""

__version__ = "0.1.0"
