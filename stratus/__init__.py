"""stratus: weather-observation preparation, labelling and classification on Spark.

The package turns multi-station weather measurements into labelled, balanced
training data and evaluated classifiers, entirely with DataFrame, SQL,
Structured Streaming and Spark ML operators:

* ``sources``    read the wide per-measure tables, the report feed and raw CSV exports
* ``functions``  column expressions (keyword classes, station column names, hash uniforms)
* ``operators``  DataFrame -> DataFrame building blocks (joins, profiles, sampling,
                 feature encoding, training, metrics, report handling)
* ``plans``      end-to-end jobs that read a folder of tables and run the operators
* ``streaming``  the continuous versions of the report-feed jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
