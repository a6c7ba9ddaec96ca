"""patrolgrid: turn time-stamped, geolocated incident reports into training data,
models and monitored predictions, as Spark DataFrame jobs.

Subpackages:

- ``functions``  column expressions (parsing, calendar features, projection, digamma)
- ``sources``    typed table readers, landing/snapshot/CSV I/O, run and prediction logs
- ``operators``  DataFrame operators: latest-version selection, nearest-facility join,
                 cleaning, exact sampling, SMOTE, encoders, feature selection,
                 profiles, metrics, training and scoring
- ``plans``      end-to-end jobs composed from the operators
- ``streaming``  Structured Streaming versions of ingestion and scoring
"""

__version__ = "0.1.0"
