"""caretrail: hospital-stay analytics and data-quality jobs on Apache Spark.

Raw encounter and lab deliveries become a bronze layer (one current version
per record, with audit columns), a validated silver layer (clean stays with
features, rejects in quarantine), and gold metrics (readmission flags, risk
scores, patient, hospital and diagnosis aggregates).  Data-quality checks,
profiles, patient history (type 2 versions) and table layout jobs work on
those layers.

Every operator is a function from DataFrames to DataFrames written with
built-in Spark expressions; the jobs in :mod:`caretrail.plans` add storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
