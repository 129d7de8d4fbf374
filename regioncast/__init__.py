"""regioncast: ingest regional daily bulletins and forecast their metrics on Spark.

Stages:
  * ``sources``   read landed feeds, the message topic, JDBC tables and the table store.
  * ``operators`` clean bulletins into the stats fact table, build population tables,
                  shape the training window, fit trends and expand forecasts.
  * ``functions`` column expressions: date parsing, list/dict literal codecs, the
                  closed-form elastic-net line.
  * ``plans``     end-to-end jobs: bootstrap, refresh, daily update, model runs,
                  and the (spark, data_dir) query functions over landed folders.
  * ``streaming`` message publishing, stream decoding, load bookkeeping and the
                  foreachBatch ingest / retrain pipeline.
"""

__version__ = "0.1.0"
