"""Customer segmentation and segment-migration analytics for loyalty-card data, on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations and ``sources`` handles
storage I/O. ``plans`` and ``streaming`` compose them into user-facing reports and jobs.
"""
