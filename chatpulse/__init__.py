"""chatpulse: sentiment analytics for comments, reviews and live chat on Apache Spark.

The package turns landed comment pages, chat records, broker records and labelled
review tables into scored messages, dashboards and trained recurrent models.  Every
job is a DataFrame / Structured Streaming plan; Python runs only inside Arrow-batched
UDFs for the recurrent network and the vocabulary lookup.

Layout:
  functions/  column expressions (cleaning, labels, record codecs, padding, geo)
  operators/  DataFrame operators (splits, vocabularies, scoring, training, search)
  sources/    readers and writers (tables, CSV exports, topics, bundles)
  streaming/  Structured Streaming jobs (scoring, indexing, chat)
  plans/      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
