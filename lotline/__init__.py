"""lotline: PySpark jobs for finding what drives the error of a home-value estimate.

The library loads parcel, sale and lookup tables, profiles and cleans them, bins, splits and scales
features, runs variance, mean and correlation tests, clusters with k-means and fits regressions.
Every operator is a function from DataFrame to DataFrame built on Spark SQL and MLlib.
"""

__version__ = "0.1.0"
