"""cohortspark: ICU risk-prediction cohorts, point-in-time features, models and
shareable evaluation reports, expressed as Spark DataFrame jobs.

Layout:
  functions/  column expressions (text normalisation, site wall-clock time, codes, hashes)
  sources/    declared schemas, site-table readers, write-once stores and bundles
  operators/  DataFrame -> DataFrame building blocks (encounters, cohorts, events,
              features, ranking, metrics, model)
  plans/      end-to-end jobs taking (spark, site_dir)
  streaming/  Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
